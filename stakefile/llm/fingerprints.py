"""Document fingerprints using improved consistent weighted sampling (Ioffe, ICDM 2010).

Each text is a bag of terms weighted by term frequency. Two fingerprints match in any given sample
with probability equal to the bags' generalised Jaccard similarity: the sum of the per-term minimum
weights divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.text import null_to_empty, extract_terms

_HEX_DIGITS = 8
# Seed stride that decorrelates the random numbers of consecutive samples.
_SAMPLE_STRIDE = 0x9E3779B97F4A7C15


def fingerprint_texts(
    df: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = 32
) -> DataFrame:
    """Return each row's `keys` and the `fingerprint` of its full `text`, 8 hex digits per sample.

    Terms are lowercased runs of letters and digits. Texts with no terms, including null and empty
    ones, share one fingerprint that matches no other. Keys may be null, and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.

    Terms are counted within their row and sampled on the map side, so only signatures are shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    term_hashes = F.sort_array(
        F.transform(extract_terms(null_to_empty("text")), lambda term: F.xxhash64(term))
    )
    run_ends = (
        "filter(sequence(1, size(codes)), n -> NOT codes[n - 1] <=> get(codes, n))"
    )
    weighted_term = "named_struct('term', codes[n - 1], 'weight', double(n - nvl(get(ends, i - 1), 0)))"
    minhash_aggs = {
        f"sample_{i}": f"min({_weighted_minhash_expr(i)})" for i in range(num_samples)
    }
    hex_expr = (
        f"lpad(lower(hex(xxhash64(low) & {16**_HEX_DIGITS - 1})), {_HEX_DIGITS}, '0')"
    )
    return (
        df.select(*keys, F.xxhash64("text"), term_hashes)
        .toDF(*key_aliases, "text_code", "codes")
        .withColumn("codes", F.expr("IF(size(codes) = 0, array(0L), codes)"))
        .withColumn("ends", F.expr(run_ends))
        .selectExpr(
            *key_aliases,
            "text_code",
            f"posexplode(transform(ends, (n, i) -> {weighted_term}))",
        )
        .selectExpr(*key_aliases, "text_code", "pos", "col.term", "col.weight")
        .groupBy(*key_aliases, "text_code")
        .agg(*to_aliased_columns(repeats="count_if(pos = 0)", **minhash_aggs))
        .selectExpr(
            *key_aliases,
            f"concat_ws('', transform(array({', '.join(minhash_aggs)}), low -> {hex_expr}))",
            "explode(sequence(1, repeats)) AS repeat",
        )
        .drop("repeat")
        .toDF(*keys, "fingerprint")
    )


def likeness(left_col: str, right_col: str) -> Column:
    """Return the fraction of samples that match between two fingerprint columns, from 0 to 1."""
    samples = [
        F.regexp_extract_all(name, F.lit("." * _HEX_DIGITS), 0)
        for name in (left_col, right_col)
    ]
    matches = F.array_remove(F.zip_with(*samples, lambda a, b: a == b), False)
    return F.size(matches) / F.size(samples[0])


def _weighted_minhash_expr(sample_index: int) -> str:
    """Build the SQL that hashes a `term` and its `weight`. A text's sample is its minimum hash.

    Ioffe draws r and c from Gamma(2, 1) and b from U(0, 1), and takes c / exp(r * (t - b + 1)) with
    t = floor(ln(weight) / r + b). Here r = -ln(u1 * u2), b = -ln(u1) / r and c = -ln(u3 * u4),
    which have exactly these distributions and need a single logarithm in the common case of t = 0.
    The hash depends only on the term and t, so it also identifies the sample.
    """
    seeded_hash = f"xxhash64(term ^ {sample_index * _SAMPLE_STRIDE % 2**63}L)"
    u1, u2, u3, u4 = (
        f"(({half} + 0.5D) * {2.0**-32}D)"
        for bits in (seeded_hash, f"xxhash64({seeded_hash})")
        for half in (f"shiftrightunsigned({bits}, 32)", f"({bits} & {2**32 - 1})")
    )
    t = f"floor(ln({u1} / weight) / ln({u1} * {u2}))"
    return f"-ln({u3} * {u4}) * {u2} * IF(weight * {u2} < 1, 1D, pow({u1} * {u2}, {t}))"
