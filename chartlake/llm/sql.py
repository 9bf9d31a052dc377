"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM referring"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[n:n + 3], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 80 * (x.size + y.size - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
           doc_id = min(other) AS kept
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""
