"""DuckDB reference queries for the ingestion reports. Tests compare job output against these."""

from __future__ import annotations

from chartlake.entities import ENTITY_NAMES
from chartlake.models.sql import as_time, build_model_query

_EXPECTED_ENTITIES = str(sorted(ENTITY_NAMES))


def _as_batch_timestamp(text: str) -> str:
    return f"CASE WHEN {text} LIKE '____-__-__T__:__:__Z' THEN {as_time(text)} END"


_LANDING_CTES = rf"""
    WITH segments AS (
        SELECT path, make_timestamp(epoch_us(modified_at)) AS modified_at,
               string_split(path, '/') AS all_parts,
               CASE WHEN len(all_parts) = 3 AND list_min(all_parts) != '' THEN all_parts END
                   AS parts
        FROM landing_files),
    classified AS (
        SELECT path, modified_at, parts[2] AS stamp, parts[1] AS feed,
               {_as_batch_timestamp("parts[2]")} AS ingested_at,
               lower(CASE WHEN contains(ltrim(parts[3], '.'), '.')
                          THEN regexp_replace(parts[3], '\.[^.]*$', '')
                          ELSE parts[3] END) AS entity,
               CASE WHEN parts IS NULL THEN 'bad_path'
                    WHEN NOT ends_with(lower(parts[3]), '.csv') THEN 'not_csv'
                    WHEN ingested_at IS NULL THEN 'bad_stamp'
                    WHEN NOT list_contains({_EXPECTED_ENTITIES}, entity) THEN 'unexpected'
                    ELSE 'accepted' END AS verdict
        FROM segments),
    batch_files AS (FROM classified WHERE verdict IN ('accepted', 'unexpected')),
    entries AS (
        SELECT feed, ingested_at AS stamp, max(transformed_at) AS transformed_at FROM batch_ledger
        WHERE {_as_batch_timestamp("ingested_at")} IS NOT NULL AND {_as_batch_timestamp("transformed_at")} IS NOT NULL
        GROUP BY ALL)"""

CLASSIFY_LANDING_FILES = f"""{_LANDING_CTES}
    SELECT path, feed, ingested_at, entity, verdict FROM classified"""

LANDING_BATCH_STATUS = f"""{_LANDING_CTES}
    SELECT feed, ingested_at,
           CASE WHEN stamp IN (SELECT stamp FROM entries e WHERE e.feed = b.feed) THEN 'processed'
                WHEN stamp > ALL (SELECT stamp FROM entries e WHERE e.feed = b.feed) THEN 'new'
                ELSE 'passed_over' END AS state,
           file_count, arrived_at,
           array_to_string([e FOR e IN {_EXPECTED_ENTITIES} IF NOT list_contains(entities, e)], ',')
               AS missing_entities
    FROM (SELECT feed, ingested_at, stamp, count(*) AS file_count, max(modified_at) AS arrived_at,
                 list(entity) AS entities
          FROM batch_files GROUP BY ALL) b"""

BATCH_LEDGER_UPSERT = f"""{_LANDING_CTES}
    SELECT feed, stamp AS ingested_at, coalesce(run_time, e.transformed_at) AS transformed_at,
           CASE WHEN run_time IS NULL THEN 'kept'
                WHEN e.transformed_at IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM (SELECT DISTINCT feed, stamp, '2025-01-02T00:00:00Z' AS run_time FROM batch_files)
    FULL JOIN entries e USING (feed, stamp)"""

PUBLISH_RAW_PARTITIONS = build_model_query(" UNION ALL ".join(f"""
        SELECT '{name}' AS entity, ingested_at,
               count(*) // count(DISTINCT column_name) AS row_count,
               count(*) FILTER (value IS NULL) AS null_values,
               count(*) FILTER (value = '') AS empty_values,
               coalesce(sum(length(value)), 0)::bigint AS characters
        FROM delivered_{name}
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ingested_at)))
        GROUP BY ingested_at""" for name in ENTITY_NAMES))
