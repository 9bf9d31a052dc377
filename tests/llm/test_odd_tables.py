"""Tests for every query and stage with nulls, duplicates, column name conflicts and empty tables."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chartlake.concurrency import map_concurrently
from chartlake.llm import queries, sql
from chartlake.llm.__main__ import main
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, collect_by_id

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
CONFLICTING_COLUMNS = "id key row document count kept score removed n_removed leaks label start a.b".split()
PER_DOCUMENT_QUERIES = [
    queries.document_languages,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.quality_verdicts,
]
CROSS_DOCUMENT_QUERIES = [
    queries.deduplicated_paragraphs,
    queries.deduplicated_substrings,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
]


def write_corpus(data_dir, extra_columns=(), **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        extra_fields = dict.fromkeys(extra_columns, "string")
        rows = [dict(zip(schema, row)) | extra_fields for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(schema | extra_fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    gen = TextGenerator(1)
    prose, item = gen.text(4), gen.line(30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose),
        (20, prose),
        (21, "a"),
        (21, "b"),
        (21, None),
    ]
    rows += [
        (None, prose),
        (None, None),
        (22, gen.text(2000)),
        (23, f"{gen.text(2)} {item}"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS,
        documents=[(*row, "north" if n % 3 else None) for n, row in enumerate(rows)],
        labels=[
            (0, 0),
            (1, None),
            (None, 1),
            (20, 1),
            (20, 1),
            (21, 0),
            (21, 1),
            (22, 1),
        ],
        benchmark=[(None, item), (1, None), (1, None)],
        pages=[(doc_id, None, text) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("none"))


def test_queries_return_one_row_per_input_row_or_per_id(spark, odd_corpus):
    deduped_ids = Counter([*range(len(EDGE_CASE_TEXTS)), 20, 21, 22, 23, None, None])
    all_ids = deduped_ids + Counter([20, 21, 21])

    def check_query(query):
        rows = query(spark, odd_corpus).collect()
        if query is queries.packed_documents:
            assert Counter(row.doc_id for row in rows if row.start == 0) == all_ids
        else:
            assert Counter(row[0] for row in rows) == (
                all_ids if query in PER_DOCUMENT_QUERIES else deduped_ids
            )

    other_queries = [queries.archived_pages, queries.packed_documents]
    map_concurrently(
        spark,
        check_query,
        [*PER_DOCUMENT_QUERIES, *CROSS_DOCUMENT_QUERIES, *other_queries],
    )


def test_empty_tables_return_empty_results(spark, empty_corpus):
    other_queries = [
        queries.archived_pages,
        queries.packed_documents,
        corpus_pipeline.run,
    ]
    all_queries = [*PER_DOCUMENT_QUERIES, *CROSS_DOCUMENT_QUERIES, *other_queries]
    assert not any(
        map_concurrently(spark, lambda q: q(spark, empty_corpus).collect(), all_queries)
    )


def test_cli_runs_query(spark, odd_corpus, tmp_path):
    main(["deduplicated_lines", odd_corpus, f"{tmp_path}/out"], spark)
    assert pq.read_table(tmp_path / "out").column_names == [
        "doc_id",
        "n_removed",
        "text",
    ]


def test_filter_stages_preserve_schema_and_values(spark, odd_corpus):
    docs = queries.read_table(spark, odd_corpus, "documents")
    input_rows = docs.collect()
    ids = Counter(row.doc_id for row in input_rows)
    expected = {
        "quality_rules": Counter([20, 20, None, 22, 23]),
        "line_dedup": ids - Counter([20, 21, 21]),
        "near_dedup": ids - Counter([20, 21, 21, EDGE_CASE_TEXTS.index("ONE")]),
        "decontamination": ids - Counter([23]),
    }

    def check_stage(name):
        filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
        rows = filtered_df.collect()
        assert filtered_df.dtypes == docs.dtypes and set(rows) <= set(input_rows)
        assert Counter(row.doc_id for row in rows) == expected[name]

    map_concurrently(spark, check_stage, expected)


def test_line_dedup_query_and_stage_remove_footers_and_boilerplate(spark, tmp_path):
    gen = TextGenerator(4)
    footer = "aa bb\ncc"
    sentence = gen.line(5)
    frequent = "dd"
    rare = gen.line(4)
    suffixes = [
        footer,
        sentence,
        frequent,
        rare,
        rare,
        footer,
        sentence,
        frequent,
        frequent,
    ]
    bodies = [gen.line(30) for _ in suffixes]
    texts = [f"{body}\n{suffix}" for body, suffix in zip(bodies, suffixes)]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    docs = queries.read_table(spark, data_dir, "documents")
    stage_output = corpus_pipeline.drop_repeated_lines(spark, docs, data_dir)
    for cleaned in (queries.deduplicated_lines(spark, data_dir), stage_output):
        assert collect_by_id(cleaned, "text") == [*texts[:5], *bodies[5:]]


def test_substring_dedup_uses_400_byte_threshold_regardless_of_word_count(
    spark, tmp_path
):
    numbers = " ".join(map(str, range(1000)))
    short = numbers[:399]
    long = numbers[-400:]
    one_word = "é" * 200
    texts = [
        f"a{short}b",
        f"c{short}d",
        f"e{long}f",
        f"g{long}h",
        f"i{one_word}j{one_word}k",
        None,
    ]
    expected = [*texts[:2], "ef", "gh", "ijk", ""]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    cleaned = queries.deduplicated_substrings(spark, data_dir)
    assert collect_by_id(cleaned, "n_bytes") == [401, 401, 402, 402, 803, 0]
    assert collect_by_id(cleaned, "n_removed") == [0, 0, 400, 400, 800, 0]
    assert collect_by_id(cleaned, "n_spans") == [0, 0, 1, 1, 2, 0]
    assert collect_by_id(cleaned, "kept_sha256") == [
        sha256(text.encode()).hexdigest() for text in expected
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    gen = TextGenerator(2)
    item = gen.line(30, "east")
    one_line = gen.line(300)
    clean = [one_line, *(gen.text(3) for _ in range(199))]
    junk = [gen.junk() for _ in range(40)]
    unique_line = gen.line(60)
    rejected = ["too short", clean[1], gen.edited(one_line, 2), f"{gen.text(2)} {item}"]
    texts = [*clean, f"{clean[2]}\n{unique_line}", *junk, *rejected]
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "north", len(text)) for n, text in enumerate(texts)],
        labels=[
            (n, int(text in clean))
            for n, text in enumerate(texts)
            if text in clean + junk
        ],
        benchmark=[(0, item)],
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(range(201))
    docs = queries.read_table(spark, data_dir, "documents")
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, data_dir).where(
        "doc_id = 200"
    )
    assert cleaned.select("text", "n_chars").collect() == [
        (unique_line, len(unique_line))
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["archived_pages", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query, statement):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[TextGenerator(3).text(2)] * 3]
    duplicates_dir = write_corpus(
        tmp_path,
        documents=list(enumerate(texts)),
        pages=[(n, None, text) for n, text in enumerate(texts)],
    )
    for data_dir in (sample_dir, duplicates_dir):
        assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))
