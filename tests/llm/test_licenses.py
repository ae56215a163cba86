"""Tests for licence scanning, checked against brute-force scoring of every passage and template."""

import random
import re
import unicodedata
from itertools import accumulate, pairwise, product

import pytest

from starsift.llm import jobs
from starsift.llm.license_templates import TEMPLATES
from starsift.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_sentences,
    read_column_by_id,
)

FULL_TEXTS = dict(reversed(TEMPLATES))


def normalize_words(text: str) -> list[str]:
    normalized = (
        unicodedata.normalize("NFKC", text).lower().replace("licence", "license")
    )
    return re.findall(r"[^\W_]+", normalized.replace("https", "http"))


def best_dice(text: str) -> float:
    sentences = re.split(r"(?<=[.!?])\s+|\n", text)
    boundaries = {
        0,
        *accumulate(len(normalize_words(sentence)) for sentence in sentences),
    }
    templates = [
        (name, set(pairwise(normalize_words(license_text))))
        for name, license_text in TEMPLATES
    ]
    bigrams = list(pairwise(normalize_words(text)))
    best_score = 0
    for (name, template), start in product(templates, range(len(bigrams))):
        passage, overlap = set(), set()
        for end, bigram in enumerate(bigrams[start:], start + 2):
            passage.add(bigram)
            if bigram in template:
                overlap.add(bigram)
            dice = 2 * len(overlap) / (len(passage) + len(template))
            if dice >= 0.8 and dice > best_score:
                is_ambiguous = any(
                    other_name != name and overlap <= other
                    for other_name, other in templates
                )
                if (
                    {start, end} <= boundaries
                    or overlap == template
                    or not is_ambiguous
                ):
                    best_score = dice
    return best_score


def scan(spark, texts, scanner=LicenseScanner()) -> list:
    rows_by_id = collect_by_id(
        scanner.scan(documents(spark, enumerate(texts)).selectExpr("*", "1 AS dice"))
    )
    return [rows_by_id[i] for i in range(len(texts))]


def test_identifies_each_template_embedded_in_prose(spark):
    prefix = "Voilà 🙂. " + random_sentences(1, 5) + "\n"
    rows = scan(
        spark,
        [
            f"{prefix}{license_text.strip()}\n{random_sentences(2, 5)}"
            for _, license_text in TEMPLATES
        ],
    )
    for row, (name, license_text) in zip(rows, TEMPLATES):
        assert row.matches == [
            (name, 1.0, len(prefix), len(prefix) + len(license_text.strip()))
        ]


def test_pruned_scan_matches_brute_force(spark):
    rng, texts = random.Random(5), []
    for i in range(120):
        # Perturb the licence texts by replacing random words.
        words = rng.choice(TEMPLATES[: 13 if i % 2 else None])[1].split()
        perturbed = ["other" if rng.random() < i / 800 else word for word in words]
        texts.append(
            f"{random_sentences(i, 2)}\n{' '.join(perturbed)}\n{random_sentences(-i, 2)}"
        )
    expected = list(map(best_dice, texts))
    assert 10 < expected.count(0) < 80
    assert [row.dice for row in scan(spark, texts)] == pytest.approx(expected)


def test_detects_notices_inside_longer_sentences(spark):
    # These notices are synthetic test data.
    texts = [
        "This project is licensed under the MIT License.",
        "Copyright 2020 Acme Inc, all rights reserved.",
        "Voilà 🙂 a map released under CC BY-SA 4.0 with all rights reserved for its legend.",
    ]
    actual = [
        [
            (match.license, match.dice, text[match.start : match.end])
            for match in row.matches
        ]
        for text, row in zip(texts, scan(spark, texts))
    ]
    reserved = "LicenseRef-All-Rights-Reserved"
    assert actual == [
        [("MIT", 1.0, "licensed under the MIT License.")],
        [(reserved, 1.0, "all rights reserved.")],
        [
            ("CC-BY-SA-4.0", 1.0, "released under CC BY-SA 4.0"),
            (reserved, 1.0, "all rights reserved"),
        ],
    ]


def test_notice_prefix_alone_does_not_match(spark):
    # This notice is synthetic test data.
    (row,) = scan(
        spark, ["This work is licensed under the terms of your contract with us."]
    )
    assert row.matches == []


def test_ignores_whitespace_case_and_comment_markers(spark):
    words = FULL_TEXTS["MIT"].upper().split()
    commented = "\n".join(
        " * " + " ".join(words[i : i + 7]) for i in range(0, len(words), 7)
    )
    rows = scan(spark, [commented, "released  under the ＭＩＴ licence"])
    assert [(row.license, row.dice) for row in rows] == [("MIT", 1.0)] * 2


def test_returns_all_notices_in_long_text(spark):
    text = f"All rights reserved. {random_sentences(1, 40_000)} Licensed under CC BY-SA 4.0."
    far_apart, repeated = scan(
        spark, [text, "Released under the MIT License.\n" * 2_000]
    )
    names = [match.license for match in far_apart.matches]
    assert names == ["LicenseRef-All-Rights-Reserved", "CC-BY-SA-4.0"]
    assert len(repeated.matches) == 2_000


def test_texts_without_license_have_no_matches(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "She lost her license under the bridge.",
        "All rights",
        "reserved.",
    ]
    assert all(
        (row.license, row.dice, row.matches) == (None, 0, [])
        for row in scan(spark, texts)
    )
    assert scan(spark, []) == []


def test_supports_custom_templates(spark):
    scanner = LicenseScanner(
        [("House", "For internal use only, do not share.")], threshold=0.6
    )
    rows = scan(spark, ["For internal use only!", "All rights reserved."], scanner)
    assert [(row.license, row.dice) for row in rows] == [("House", 2 / 3), (None, 0)]


def test_job_flags_documents_with_notices(spark, medium_tables):
    rows_by_id = collect_by_id(jobs.scan_licenses(spark, medium_tables))
    texts = read_column_by_id(medium_tables, "documents", "text")
    expected_ids = {
        i for i, text in texts.items() if re.search("[Ll]icense|rights", text)
    }
    assert (
        expected_ids
        and {i for i, row in rows_by_id.items() if row.license} == expected_ids
    )
