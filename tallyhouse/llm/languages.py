"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary, which is simply a sample of its text. A
document is compressed with every dictionary and assigned the language with the smallest output.
"""

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    octet_length,
    sort_array,
)

from tallyhouse.functions.columns import nested_literal
from tallyhouse.llm.columns import (
    extract_matches,
    uniform_hash,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"

# Maximum characters per sampled chunk, so that no single text dominates a dictionary.
SAMPLE_CHUNK_CHARS = 256

# Long texts are compressed in chunks. Otherwise they would soon act as their own dictionary.
CHUNK_BYTES = 4096

# Level 6 tries several matches at each position, which separates languages much better than the
# faster levels do.
COMPRESSION_LEVEL = 6

# ASCII punctuation, digits and control characters carry no language signal, so map them to spaces.
NON_ALPHA_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
NON_ALPHA_TO_SPACE = bytes.maketrans(NON_ALPHA_BYTES, b" " * len(NON_ALPHA_BYTES))
MULTI_SPACE_PATTERN = re.compile(rb"  +")

PREDICTION_TYPE = pa.struct(
    [("language", pa.string()), ("closest", pa.string()), ("margin", pa.float64())]
)


def fit_dictionaries(
    labelled_docs: DataFrame, dictionary_bytes: int = 2**17, max_languages: int = 500
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from at most ``dictionary_bytes`` of its ``text``.

    Chunks are sampled uniformly by content hash and deduplicated, so the result is independent of
    ids and row order. Rows with a null language or no letters contribute no chunks, and empty
    input gives no dictionaries. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    texts = labelled_docs.select("lang", "text").filter(col("lang").isNotNull())
    lang_sizes = (
        texts.groupBy("lang").agg(F.sum(octet_length("text"))).take(max_languages + 1)
    )
    if len(lang_sizes) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")

    dictionaries = {}
    sample_rates = {
        lang: 2 * dictionary_bytes / size for lang, size in lang_sizes if size
    }
    while sample_rates:
        samples = _sample_chunks(texts, sample_rates, dictionary_bytes)
        dictionaries |= {
            lang: _normalise_text(sample) for lang, sample in samples.items()
        }
        # Heavily duplicated text yields too few distinct chunks, so resample it at a higher rate.
        undersampled = [
            lang
            for lang in sample_rates
            if len(samples.get(lang, "").encode()) < dictionary_bytes / 2
        ]
        sample_rates = {
            lang: 16 * sample_rates[lang]
            for lang in undersampled
            if sample_rates[lang] < 1
        }
    return dictionaries


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify the language of each full ``text``, adding or replacing the following columns.

    - ``closest``: the language whose dictionary compresses the text best. Ties are broken by name.
    - ``margin``: the fraction of bytes saved relative to the runner-up, from 0 to 1. It is 1 if
      there is no other language.
    - ``language``: ``closest``, or ``und`` if the margin is below ``min_margin``.

    If the text is null or has no letters, or there are no dictionaries, ``language`` and
    ``closest`` are ``und`` and the margin is 0. Predictions depend only on the row's text, so
    duplicate rows get the same result. Empty input produces empty output.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @arrow_udf("language string, closest string, margin double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(sample)
            for lang, sample in broadcast_dictionaries.value.items()
        }
        for texts in batches:
            best_matches = (
                _find_closest_language(text.as_py() or "", compressors)
                for text in texts
            )
            predictions = [
                (closest if margin >= min_margin else UNDETERMINED, closest, margin)
                for closest, margin in best_matches
            ]
            yield pa.array(predictions, PREDICTION_TYPE)

    return with_struct_fields(docs, identify("text"))


def _sample_chunks(
    texts: DataFrame, sample_rates: dict[str, float], max_bytes: int
) -> dict[str, str]:
    """Sample distinct chunks for each language in ``sample_rates``, up to ``max_bytes`` each."""
    chunk = col("piece")
    sample_rate = nested_literal(sample_rates, "map<string, double>")[col("lang")]
    chunks = extract_matches(text_or_empty(), f"(?s).{{1,{SAMPLE_CHUNK_CHARS}}}")
    lang_window = Window.partitionBy("lang").orderBy(uniform_hash(chunk), chunk)
    samples = (
        texts.select("lang", explode(chunks).alias("piece"))
        .filter((uniform_hash(chunk) < sample_rate) & chunk.rlike(r"\p{L}"))
        .distinct()
        .withColumn("filled", F.sum(octet_length(chunk) + 1).over(lang_window))
        .filter(col("filled") <= max_bytes)
        .groupBy("lang")
        .agg(concat_ws(" ", sort_array(collect_list(chunk))))
    )
    return dict(samples.collect())


def _normalise_text(text: str) -> bytes:
    return MULTI_SPACE_PATTERN.sub(
        b" ", f" {text} ".lower().encode().translate(NON_ALPHA_TO_SPACE)
    )


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, source_size=CHUNK_BYTES, dict_size=len(sample), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_closest_language(
    text: str, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    normalised = _normalise_text(text)
    chunks = [
        normalised[start : start + CHUNK_BYTES]
        for start in range(0, len(normalised), CHUNK_BYTES)
    ]
    (min_size, closest), *others = sorted(
        (sum(len(compressor.compress(chunk)) for chunk in chunks), lang)
        for lang, compressor in compressors.items()
    )
    return closest, 1 - min_size / others[0][0] if others else 1.0
