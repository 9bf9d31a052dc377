"""Language identification by compression.

Each language has a Zstandard raw-content dictionary, which is simply a sample of its text. A text
is encoded with every dictionary, and belongs to the language that makes it smallest.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import sample_per_label
from chartlake.llm.tasks import chunk_bounds, text_job
from chartlake.llm.words import normalise_text

UNDETERMINED = "und"

_PASSAGE_CHARACTERS = 256
# Texts are encoded in blocks, as a long one would soon match itself and ignore the dictionary.
_BLOCK_BYTES = 4096
# Compression level and shortest match: a quick encoding, and one that is added for close calls.
_QUICK, _THOROUGH = (3, 4), (19, 3)
_CLOSE_MARGIN_BYTES = 16
# Zstandard seeks no match in a block's last bytes, and stores a block as it is if it gains little.
_PADDING = b" " * 32

_PREDICTION_TYPE = "best_lang string, score double, margin double"


def learn_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = 128 << 10,
    sample_documents: int = 1000,
    max_languages: int = 128,
) -> dict[str, bytes]:
    """A dictionary for each non-null ``lang`` that has a text with a letter, commonest first.

    It consists of random passages of up to ``sample_documents`` different texts. At most
    ``max_languages`` dictionaries reach the caller; more languages are an error.
    """
    has_letter = F.col("text").rlike(r"\p{L}")
    labelled = docs.select(
        F.col("lang").alias("label"), F.make_valid_utf8("text").alias("text")
    )
    passage = F.lit(rf"(?s).{{1,{_PASSAGE_CHARACTERS}}}\S{{0,32}}")
    with text_job(docs.sparkSession) as store:
        usable = labelled.where(F.col("label").isNotNull() & has_letter)
        counts = usable.groupBy("label").count().orderBy(F.desc("count"), "label")
        contents = {row.label: [] for row in counts.take(max_languages + 1)}
        if len(contents) > max_languages:
            raise ValueError(f"the documents have more than {max_languages} languages")
        texts = sample_per_label(usable, sample_documents, store)
        passages = texts.withColumn(
            "text", F.explode(F.regexp_extract_all("text", passage, 0))
        )
        enough = 2 * dictionary_bytes // _PASSAGE_CHARACTERS
        sample = sample_per_label(passages.where(has_letter), enough, store).toArrow()

    sample = sample.sort_by("draw")
    for lang, text in zip(
        sample["label"].to_pylist(), _normalize_texts(sample["text"].combine_chunks())
    ):
        contents[lang].append(text.rstrip())
    return {
        lang: b"".join(parts)[:dictionary_bytes].ljust(8)
        for lang, parts in contents.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add the language of each text, which depends on nothing but the text.

    - ``best_lang``: the language with the smallest encoding; of equals, the first dictionary.
    - ``margin``: how much smaller that encoding is than the next, as a share of the next.
    - ``score``: the winner's weight from 0 to 1, if each further byte divides a weight by e.
    - ``language``: ``best_lang``, or "und" if the margin is below ``min_margin``.

    Without a letter in the text, or without dictionaries, both are "und" and the numbers 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf(_PREDICTION_TYPE)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(shared.value)
        for texts in batches:
            yield classifier.verdicts(texts)

    verdict = classify(F.make_valid_utf8("text"))
    accepted = F.when(F.col("margin") >= min_margin, F.col("best_lang")).otherwise(
        UNDETERMINED
    )
    fields = {name: verdict[name] for name in ("best_lang", "score", "margin")}
    return docs.withColumns(fields).withColumn("language", accepted)


class _Classifier:
    """One task's compressors."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = list(dictionaries)
        self._quick = [
            _make_compressor(content, *_QUICK) for content in dictionaries.values()
        ]
        self._thorough = [
            _make_compressor(content, *_THOROUGH) for content in dictionaries.values()
        ]

    def verdicts(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
        rows = [
            (
                self._verdict(text)
                if lettered and self._languages
                else (UNDETERMINED, 0.0, 0.0)
            )
            for text, lettered in zip(_normalize_texts(texts), has_letter)
        ]
        fields = {
            "best_lang": pa.string(),
            "score": pa.float64(),
            "margin": pa.float64(),
        }
        return pa.array(rows, pa.struct(fields))

    def _verdict(self, text: bytes) -> tuple[str, float, float]:
        starts = range(0, len(text), _BLOCK_BYTES)
        blocks = [text[start : start + _BLOCK_BYTES] + _PADDING for start in starts]
        sizes = np.zeros(len(self._languages))
        for compressors in (self._quick, self._thorough):
            sizes += [
                sum(len(each.compress(block)) for block in blocks)
                for each in compressors
            ]
            best, second, *_ = sorted([*sizes, np.inf])
            if second - best > _CLOSE_MARGIN_BYTES:
                break
        score = 1 / np.exp(best - sizes).sum()
        return self._languages[sizes.argmin()], score, 1 - best / second


def _make_compressor(
    content: bytes, level: int, min_match: int
) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=_BLOCK_BYTES, dict_size=len(content), min_match=min_match
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Each text as its different lower-case runs of letters, with one space around each.

    A repeated word would match itself under every dictionary, and only add noise.
    """
    for start, end in chunk_bounds(texts):
        for text in (
            normalise_text(texts[start:end], digits=False).cast(pa.binary()).to_pylist()
        ):
            yield b" ".join([b"", *dict.fromkeys(text.split()), b""])
