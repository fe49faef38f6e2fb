"""MinHash fingerprints give an unbiased estimate of the Jaccard similarity of shingle sets."""

from statistics import mean, pstdev

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    split_words,
    with_conflicting_columns,
)
from waybill.errors import ConfigError
from waybill.llm.fingerprints import MinHash, to_hex


def shingles(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def jaccard(left, right):
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def estimates(spark, minhash, pairs):
    pairs_df = documents(
        spark, [left for left, _ in pairs], other=[right for _, right in pairs]
    )
    similarity = minhash.similarity(
        minhash.fingerprint("text"), minhash.fingerprint("other")
    )
    return [row[1] for row in sorted(pairs_df.select("doc_id", similarity).collect())]


@pytest.mark.parametrize("bits", [1, 2, 8, 16])
@pytest.mark.parametrize("words", [12, 600])
def test_estimates_are_unbiased_even_when_most_bins_are_empty(spark, bits, words):
    pairs = [
        [
            f"{random_text(n, words)} {random_text(f'{side}{n}', words // 4)}"
            for side in "ab"
        ]
        for n in range(80)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimates(spark, MinHash(bits=bits), pairs), pairs)
    ]
    assert abs(mean(errors)) < 0.025
    assert pstdev(errors) < (0.1 if bits < 8 else 0.065)


def reference_fingerprint(minhash, text):
    def chain_hashes(*values):
        """Hash multiple values the way Spark does, using each hash as the seed for the next."""
        seed = 42
        for value, size in values:
            seed = xxhash.xxh64_intdigest(value.to_bytes(size, "little"), seed)
        return seed

    minima = {}
    for shingle in shingles(text):
        hashed = (
            chain_hashes(
                (minhash.seed, 4),
                *((xxhash.xxh64_intdigest(word.encode(), 42), 8) for word in shingle),
            )
            | 1
        )
        bin_id = (hashed ^ 2**63) * minhash.bins >> 64
        minima[bin_id] = min(hashed, minima.get(bin_id, hashed))
    signature = []
    for bin_id in range(minhash.bins):
        start, stride = minhash.probe_sequence(bin_id)
        probes = [
            bin_id,
            *(
                (start + attempt * stride) % minhash.bins
                for attempt in range(minhash.bins)
            ),
        ]
        signature.append(
            chain_hashes(
                (next(minima[probe] for probe in probes if probe in minima), 8),
                (bin_id, 4),
            )
            % 256
        )
    return bytes(signature).hex()


def test_fingerprints_match_python_reference_exactly(spark):
    minhash = MinHash(seed=3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(words, words) for words in range(0, 400, 4)),
    ]
    rows = sorted(
        documents(spark, texts)
        .select("doc_id", to_hex(minhash.fingerprint("text")))
        .collect()
    )
    assert [fingerprint for _, fingerprint in rows] == [
        reference_fingerprint(minhash, text) for text in texts
    ]


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        max(estimates(spark, MinHash(bits=4), [(f"a{n}", f"b{n}") for n in range(100)]))
        < 0.15
    )


def test_edge_case_fingerprints_map_one_to_one_to_normalised_words(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two\nWORDS "]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    rows = docs.select("text", to_hex(MinHash().fingerprint("text"))).collect()
    assert {len(fingerprint) for _, fingerprint in rows} == {256}
    distinct_pairs = {
        (tuple(split_words(text)), fingerprint) for text, fingerprint in rows
    }
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({fingerprint for _, fingerprint in rows})
    )
    assert estimates(
        spark, MinHash(), [(None, ""), (EDGE_CASE_TEXTS[-1], EDGE_CASE_TEXTS[-1])]
    ) == [1.0, 1.0]


def test_handles_null_fingerprint_and_empty_input(spark):
    minhash = MinHash()
    null_fingerprint = F.lit(None).cast("array<long>")
    result_df = spark.range(1).select(
        minhash.similarity(
            minhash.fingerprint(F.col("id").cast("string")), null_fingerprint
        )
    )
    assert result_df.first()[0] is None
    assert not uses_python_udf(result_df)
    assert documents(spark, []).select(minhash.fingerprint("text")).collect() == []


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 4}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ConfigError):
        MinHash(**settings)
