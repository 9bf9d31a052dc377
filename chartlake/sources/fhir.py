"""Explode FHIR R4 bundles into resources and resolve the references between them.

A bundle may hold a site's entire delivery, so entries are exploded into rows and references are
resolved with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN
from chartlake.functions.parsing import parse_time
from chartlake.operators.joins import skew_join
from chartlake.sources.raw import SOURCE

UNREADABLE = "unreadable"
ENTRY_KEY = [SOURCE, "position"]
CODEABLE_CONCEPT = (
    "struct<coding: array<struct<code: string, display: string>>, text: string>"
)

# The references to resolve, mapped to their paths within a resource.
_REFERENCE_PATHS = {
    "subject": "subject",
    "encounter": "encounter",
    "site": "serviceProvider",
    "participant": "participant[0].individual",
    "medication": "medicationReference",
    "practitioner": "practitioner",
    "organization": "organization",
    "insurer": "insurer",
    "prescription": "prescription",
    "billed": "item[0].encounter[0]",
}


def explode_bundle_entries(bundles: DataFrame) -> DataFrame:
    """Explode bundles (``_source``, ``ingested_at``, ``content``) into one row per resource.

    A null batch timestamp falls back to the bundle's own timestamp. Content that is not a single
    JSON object of type Bundle, or has no batch timestamp, yields one row of type ``UNREADABLE``.
    """
    # Wrap the content in brackets so that trailing text after the first JSON value fails to parse.
    parse_expr = "explode(array(try_parse_json('[' || content || ']')))"
    parsed = bundles.withColumn("values", F.expr(parse_expr))
    with_batch = parsed.withColumn(
        BATCH_COLUMN, F.coalesce(BATCH_COLUMN, parse_time(F.expr(_at("[0].timestamp"))))
    )
    is_valid_expr = (
        f"{_at('[0].resourceType')} <=> 'Bundle' AND {_at('[1]', 'variant')} IS NULL"
        f" AND {BATCH_COLUMN} IS NOT NULL AS is_sound"
    )
    entries_expr = f"if(is_sound, {_at('[0].entry', 'array<variant>')}, NULL)"
    exploded = with_batch.selectExpr(
        SOURCE, BATCH_COLUMN, "values", is_valid_expr
    ).selectExpr(
        SOURCE,
        BATCH_COLUMN,
        "is_sound",
        f"posexplode_outer({entries_expr}) AS (position, values)",
    )

    reference_exprs = {
        name: _at(f".resource.{path}.reference")
        for name, path in _REFERENCE_PATHS.items()
    }
    map_args = ", ".join(f"'{name}', {expr}" for name, expr in reference_exprs.items())
    contained_expr = _at(
        ".resource.contained", f"array<struct<id: string, code: {CODEABLE_CONCEPT}>>"
    )
    return exploded.selectExpr(
        *ENTRY_KEY,
        BATCH_COLUMN,
        f"if(is_sound, {_at('.resource.resourceType')}, '{UNREADABLE}') AS type",
        f"{_at('.fullUrl')} AS full_url",
        f"{_at('.resource.id')} AS id",
        f"{_at('.resource.code', CODEABLE_CONCEPT)} AS code",
        f"{contained_expr} AS contained",
        f"map_filter(map({map_args}), (name, text) -> text IS NOT NULL) AS links",
        f"if(is_sound, to_json({_at('.resource', 'variant')}), '{{}}') AS resource",
    ).where("startswith(resource, '{')")


def resolve_references(entries: DataFrame) -> DataFrame:
    """Build a ``targets`` map (``position``, ``id``, ``code``) for each entry with references.

    After stripping any version suffix, a reference resolves to the first match of: the ``#id`` of a
    contained resource, the ``fullUrl`` of an entry in the same bundle, or the trailing type and id
    of such an entry. An unresolved reference gets a null position, and its id is the text after
    the last slash or colon.
    """
    references = entries.selectExpr(
        *ENTRY_KEY, "contained", "explode(links) AS (link, text)"
    )
    references = references.withColumn(
        "text", F.regexp_replace("text", r"/_history/[^/]+\z", "")
    )
    relative_ref_expr = "if(contains(text, '/'), substring_index(text, '/', -2), NULL)"
    lookup_keys = references.selectExpr(
        *ENTRY_KEY,
        "link",
        "substring_index(substring_index(text, '/', -1), ':', -1) AS last_part",
        "get(filter(contained, each -> '#' || each.id = text), 0) AS inside",
        f"posexplode(if(text LIKE '#%', array(NULL), array(text, {relative_ref_expr}))) AS (way, address)",
    )
    relative_ref_expr = "if(contains(type || id, '/'), NULL, type || '/' || id)"
    entry_index = (
        entries.selectExpr(
            "*", f"posexplode(array(full_url, {relative_ref_expr})) AS (way, address)"
        )
        .where("address IS NOT NULL")
        .groupBy(SOURCE, "way", "address")
        .agg(F.min(F.struct("position", "id", "code")).alias("entry"))
    )
    target_expr = """CASE WHEN entry IS NOT NULL THEN entry
                     WHEN inside IS NOT NULL THEN struct(NULL AS position, inside.id, inside.code)
                     ELSE struct(NULL AS position, last_part AS id, NULL AS code) END"""
    candidate = F.expr(
        f"struct(entry IS NULL AS is_guess, way, link, {target_expr} AS target)"
    )
    candidates = (
        skew_join(lookup_keys, entry_index, [SOURCE, "way", "address"], "left")
        .groupBy(*ENTRY_KEY)
        .agg(F.sort_array(F.collect_list(candidate)).alias("options"))
    )
    best_match_expr = (
        "name -> struct(name, filter(options, each -> each.link = name)[0].target)"
    )
    return candidates.selectExpr(
        *ENTRY_KEY,
        f"map_from_entries(transform(array_distinct(options.link), {best_match_expr})) AS targets",
    )


def _at(path: str, data_type: str = "string") -> str:
    """Build SQL to extract a path from the ``values`` variant; null if missing or not castable."""
    return f"try_variant_get(values, '${path}', '{data_type}')"
