"""Test the licence scan against a brute-force comparison of every passage with every template."""

import random
import re
from itertools import combinations, pairwise

import pytest

from stakefile.llm.licence_templates import TEMPLATES
from stakefile.llm.licences import scan_licences
from stakefile.llm.queries import licence_notices
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_words,
)
from tests.support.tables import assert_same_rows, read_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def extract_bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def extract_passages(text):
    """Return every candidate passage with the number of paragraphs joined to build it."""
    separators = (r"\n(?:[^\w\n]|_)*\n", r"\n", r"[.!?]\s|\n")
    paragraphs = [
        part for part in re.split(separators[0], text) if re.search(r"[^\W_]", part)
    ]
    spans = (
        paragraphs[start:end]
        for start, end in combinations(range(len(paragraphs) + 1), 2)
    )
    segments = (
        text,
        *(part for separator in separators for part in re.split(separator, text)),
    )
    return {
        *((part, 1) for part in segments),
        *(("\n\n".join(span), len(span)) for span in spans),
    }


def passages_overlap(passage, other):
    return passage in other or (other in passage and 2 * len(other) > len(passage))


def compute_expected(rows, min_dice):
    templates = [
        (name, extract_bigrams(text), text.count("\n\n") + 1)
        for name, text in TEMPLATES
    ]
    for doc_id, text, *_ in rows:
        matches = []
        for passage, paragraph_count in extract_passages(text or ""):
            bigrams = extract_bigrams(passage)
            negated_scores = [
                (
                    -2
                    * len(bigrams & template_bigrams)
                    / (len(bigrams) + len(template_bigrams)),
                    name,
                )
                for name, template_bigrams, max_paragraphs in templates
                if paragraph_count <= max_paragraphs
            ]
            matches.append((*min(negated_scores, default=(0, "")), passage))
        notices = sorted(match for match in matches if -match[0] >= min_dice)
        best_match = (
            (notices[0][1], -notices[0][0], notices[0][2]) if notices else (None,) * 3
        )
        best_by_licence = {
            name: (rank, passage) for rank, name, passage in reversed(notices)
        }
        licences = [
            name
            for name, (rank, passage) in best_by_licence.items()
            if not any(
                other_rank < rank and passages_overlap(passage, other)
                for other_rank, other in best_by_licence.values()
            )
        ]
        yield doc_id, *best_match, *sorted(licences)


def make_perturbed_notices():
    """Yield each template with a few words dropped or added, embedded in synthetic text."""
    rng = random.Random(1)
    for n, (_, text) in enumerate(TEMPLATES * 2):
        words = [word for word in text.split() if rng.random() > 0.08] + generate_words(
            n, n % 3
        )
        parts = [
            " ".join(generate_words(-n, 9)),
            " ".join(words),
            rng.choice(["", *NOTICES]),
        ]
        yield 100 + n, rng.choice(["\n", "\n\n", ". ", " "]).join(parts)


def make_fragmented_notices():
    """Yield templates split at random into up to six paragraphs, embedded in synthetic text."""
    rng = random.Random(2)
    for n, (_, text) in enumerate(TEMPLATES[:12] * 6):
        words = text.split()
        split_points = [
            0,
            *sorted(rng.choices(range(len(words)), k=n // 12)),
            len(words),
        ]
        parts = [
            generate_words(n, 150),
            *(words[start:end] for start, end in pairwise(split_points)),
            generate_words(-n, 9),
        ]
        yield 1_000 + n, "\n\n".join(map(" ".join, parts))


@pytest.mark.parametrize("min_dice", [0.8, 0.6])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rows = [
        *make_edge_case_rows(),
        *make_perturbed_notices(),
        *make_fragmented_notices(),
    ]
    results = scan_licences(make_documents_df(spark, rows), min_dice=min_dice).collect()
    assert_same_rows(
        [(*row[:-1], *row.licences) for row in results],
        compute_expected(rows, min_dice),
    )


def test_detects_wrapped_header_in_comment(spark):
    header = next(text for licence, text in TEMPLATES if licence == "AGPL-3.0")
    comment = "\n".join(f"# {line.strip().upper()}" for line in header.splitlines())
    text = f"# Made up for the test\n#\n{comment.replace('LICENSE', 'LICENCE')}\n\nprint(1)"
    result = scan_licences(make_documents_df(spark, [(1, text)])).first()
    assert (result.licence, result.dice) == ("AGPL-3.0", 1)


@pytest.mark.parametrize("licence", ["BSD-2-Clause", "BSD-3-Clause"])
def test_detects_multi_paragraph_licence_in_longer_file(spark, licence):
    terms = next(text for name, text in TEMPLATES if name == licence)
    comment = "\n".join(f" * {line.strip()}" for line in terms.splitlines())
    text = f"/* Made up. All rights reserved.\n *\n{comment}\n */\n\n{' '.join(generate_words(1, 500))}"
    result = scan_licences(make_documents_df(spark, [(1, text)])).first()
    assert (result.licence, result.dice) == (licence, 1)
    assert result.licences == [licence, "LicenseRef-All-Rights-Reserved"]


def test_breaks_ties_by_licence_name(spark):
    templates = [("B", "use it freely"), ("A", "Use it freely!")]
    result = scan_licences(
        make_documents_df(spark, [(1, "use it, freely")]), templates
    ).first()
    assert (result.licence, result.licences) == ("A", ["A"])


def test_detects_sample_notices_without_shuffle(spark, sample_dir):
    notices_df = licence_notices(spark, sample_dir)
    licences_by_doc = {row.doc_id: set(row.licences) for row in notices_df.collect()}
    for row in read_rows(sample_dir, "documents"):
        expected = {
            NOTICES[line] for line in row["text"].split("\n") if line in NOTICES
        }
        assert expected <= licences_by_doc[row["doc_id"]]
        assert (
            re.search("(?i)license|reserved", row["text"])
            or not licences_by_doc[row["doc_id"]]
        )
    assert set().union(*licences_by_doc.values()) == set(NOTICES.values())
    assert "Exchange" not in get_executed_plan(notices_df)
    assert_no_python_udfs(notices_df)


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_documents_df(spark, [])).isEmpty()
