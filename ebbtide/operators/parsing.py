"""Parse raw CSV lines into typed rows, recording a reason for each rejected line.

The first line of a file is its header, with columns in any order. Unknown columns and empty lines are ignored.
A line is rejected with the first reason that applies:

* ``field_count``: the number of fields differs from the header.
* ``bad_value``: a field cannot be cast to its column's type.
* ``no_key``: the player ID, or a date column present in the header, is null.

Jobs that select rows by source also reject every line from an unrecognized source as ``unknown_source``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, count, expr

from ebbtide.config import validate_choice
from ebbtide.functions.text import null_if_token, strict_cast, split_fields, string_list
from ebbtide.operators.joins import lookup_join
from ebbtide.operators.reshaping import pad_groups
from ebbtide.schemas import (
    DAILY_TABLES,
    KEY,
    STAGING,
    Schema,
    conform_to_schema,
    get_base_metric,
)
from ebbtide.session import create_small_dataframe

LINEAGE_COLUMNS = ("file_id", "line_no", "folder", "source_name")
FIELDS: Schema = {
    name: dtype for schema in STAGING.values() for name, dtype in schema.items()
}
METRIC_TYPES = ("int", "bigint", "double")

_WORKING_COLUMNS = (
    "line",
    "reason",
    "fields",
    "filled",
    "width",
    "header_no",
    "is_complete",
    "day_num",
    "window_no",
)

SourceSchemas = Mapping[str, Schema]


def build_source_schemas(extra_metrics: SourceSchemas) -> SourceSchemas:
    """Extend the nine source schemas with extra metric columns, given as ``{source: {name: type}}``."""
    reserved_names = {*FIELDS, *LINEAGE_COLUMNS, *_WORKING_COLUMNS}
    for source, metrics in extra_metrics.items():
        validate_choice(source, DAILY_TABLES, "daily source")
        for name, dtype in metrics.items():
            validate_choice(dtype, METRIC_TYPES, "metric type")
            if (
                not name.isidentifier()
                or name.lower() in reserved_names
                or name.endswith("_at")
                or get_base_metric(name)
            ):
                raise ValueError(f"{name!r} cannot be the name of a new metric")
            reserved_names.add(name.lower())
    return {
        source: {**schema, **extra_metrics.get(source, {})}
        for source, schema in STAGING.items()
    }


def parse_known_sources(
    lines: DataFrame, schemas: SourceSchemas = STAGING
) -> DataFrame:
    """Parse like :func:`parse_lines`, but reject lines from unknown sources so they are not silently dropped."""
    is_known = f"source_name IN ({string_list(schemas)})"
    unknown_lines = lines.filter(f"NOT {is_known}").selectExpr(
        *LINEAGE_COLUMNS, "'unknown_source' AS reason", "line"
    )
    return parse_lines(lines.filter(is_known), schemas).unionByName(
        unknown_lines, allowMissingColumns=True
    )


def parse_lines(lines: DataFrame, schemas: SourceSchemas = STAGING) -> DataFrame:
    """Parse each data line into lineage columns plus the typed columns of all sources.

    ``reason`` and the raw ``line`` are populated only for rejected lines.
    """
    fields = {
        name: dtype for schema in schemas.values() for name, dtype in schema.items()
    }
    cast_exprs = [
        f"{strict_cast(f'get(fields, {name}_at)', dtype)} AS {name}"
        for name, dtype in fields.items()
    ]
    non_null_count = f"size(filter(known_at, at -> {null_if_token('get(fields, at)')} IS NOT NULL)) AS filled"
    typed = (
        _with_headers(lines, schemas)
        .filter("line_no > header_no AND line != ''")
        .selectExpr("*", f"{split_fields('line')} AS fields")
        .selectExpr(
            "*", *cast_exprs, non_null_count, "size(fields) = width AS is_complete"
        )
    )
    # explode() blocks predicate pushdown. Without it, a filter on reason would evaluate the parsing again.
    validated = typed.selectExpr(
        "*", f"explode(array({_rejection_reason_expr(fields)})) AS reason"
    )
    return validated.selectExpr(
        *LINEAGE_COLUMNS, *fields, "reason", "IF(reason IS NULL, NULL, line) AS line"
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from all sources, with lineage columns and all :data:`FIELDS`."""
    return parsed.filter("reason IS NULL").select(*LINEAGE_COLUMNS, *FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines, with lineage columns and the rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        *LINEAGE_COLUMNS, "reason", "line"
    )


def source_rows(
    parsed: DataFrame, source: str, schemas: SourceSchemas = STAGING
) -> DataFrame:
    """Return the accepted rows of one source, conformed to its schema."""
    return conform_to_schema(
        parsed.filter(col("source_name") == source).filter("reason IS NULL"),
        schemas[source],
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per folder and source."""
    return parsed.groupBy("folder", "source_name").agg(
        expr("count_if(reason IS NULL) AS accepted"), count("reason").alias("rejected")
    )


def summarize_delivered_sources(lines: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Report ``files``, ``data_lines`` and ``status`` for each required or delivered source in each folder.

    The status is 'present', 'missing' or 'unknown'. A missing source marks the entire folder as ``refused``.
    """
    file_stats = (
        lines.filter(f"folder IN ({string_list(folders)})")
        .groupBy("folder", "source_name", "file_id")
        .agg(
            expr(
                "count_if(line != '') - int(min_by(line != '', line_no)) AS data_lines"
            )
        )
    )
    required = create_small_dataframe(
        lines.sparkSession,
        product(folders, STAGING),
        "folder string, source_name string",
    )
    status = f"CASE WHEN source_name NOT IN ({string_list(STAGING)}) THEN 'unknown' WHEN files = 0 THEN 'missing' END"
    return (
        file_stats.unionByName(required, allowMissingColumns=True)
        .groupBy("folder", "source_name")
        .agg(
            count("file_id").alias("files"),
            expr("coalesce(sum(data_lines), 0) AS data_lines"),
        )
        .withColumn("status", expr(f"coalesce({status}, 'present')"))
        .withColumn(
            "refused",
            bool_or(col("status") == "missing").over(Window.partitionBy("folder")),
        )
    )


def source_coverage(accepted: DataFrame, folders: tuple[str, ...]) -> DataFrame:
    """Count the players inside and outside each folder's sample, per daily source.

    A single aggregation flags the sources each player appears in, which avoids joining each source to the sample.
    """
    source_flags = [
        expr(f"bool_or(source_name = '{source}') AS in_{source}") for source in STAGING
    ]
    players = (
        accepted.filter(f"folder IN ({string_list(folders)})")
        .groupBy("folder", KEY)
        .agg(*source_flags)
    )
    stats_exprs = [
        f"struct('{source}' AS source_name, count_if(in_sample) AS sampled_users, "
        f"count_if(in_{source} AND in_sample) AS active_users, "
        f"count_if(in_{source} AND NOT in_sample) AS unsampled_users)"
        for source in DAILY_TABLES
    ]
    return (
        pad_groups(players, "folder string", folders)
        .groupBy("folder")
        .agg(expr(f"array({', '.join(stats_exprs)}) AS sources"))
        .selectExpr("folder", "inline(sources)")
        .selectExpr("*", "try_divide(active_users, sampled_users) AS coverage")
    )


def _with_headers(lines: DataFrame, schemas: SourceSchemas) -> DataFrame:
    """Join each line to its file's header metadata. ``<field>_at`` is the field's index, or -1 if absent."""
    index_exprs = {
        f"{name}_at": f"int(array_position(names, '{name}')) - 1" for name in FIELDS
    }
    index_exprs |= {
        f"{name}_at": f"IF(source = '{source}', int(array_position(names, '{name}')) - 1, -1)"
        for source, schema in schemas.items()
        for name in schema
        if name not in FIELDS
    }
    header_aggs = [
        "min(line_no) AS header_no",
        "min_by(line, line_no) AS header",
        "min(source_name) AS source",
    ]
    headers = (
        lines.groupBy("file_id")
        .agg(*map(expr, header_aggs))
        .selectExpr(
            "file_id", "header_no", "source", f"{split_fields('header')} AS names"
        )
        .selectExpr(
            "*",
            "size(names) AS width",
            *[f"{sql} AS {name}" for name, sql in index_exprs.items()],
        )
        .selectExpr(
            "* EXCEPT (names, source)",
            f"array_remove(array({', '.join(index_exprs)}), -1) AS known_at",
        )
    )
    return lookup_join(lines, headers, "file_id")


def _rejection_reason_expr(fields: Schema) -> str:
    """Build the SQL expression for a line's rejection reason, which is null for valid lines.

    A failed cast is detected when fewer known fields are non-null after casting than before.
    """
    parsed_count = " + ".join(f"int({name} IS NOT NULL)" for name in fields)
    null_date_checks = [
        f"{name}_at >= 0 AND {name} IS NULL"
        for name, dtype in fields.items()
        if dtype == "date"
    ]
    return f"""CASE WHEN NOT is_complete THEN 'field_count'
                    WHEN {parsed_count} < filled THEN 'bad_value'
                    WHEN {KEY} IS NULL OR {" OR ".join(null_date_checks)} THEN 'no_key' END"""
