"""Tests for template-based line deduplication. All text built here is synthetic."""

import random
import re
from collections import Counter, defaultdict
from math import ceil

import pytest

from claimcloak.llm import queries
from claimcloak.llm.line_dedup import (
    TemplateRules,
    drop_template_lines,
    find_template_lines,
)
from tests.llm.corpora import documents, read_sample_rows, words_of
from tests.support import get_query_plan, collect_sorted_rows

RULES = TemplateRules(min_documents=3)
NAMES = "Ada Bo Cy Di Ed Flo".split()


def reference_line_dedup(texts, rules):
    def mask_numbers(line):
        return ["<*>" if re.search("[0-9]", token) else token for token in line]

    def get_leaf_key(line):
        return len(line), *mask_numbers(line)[: rules.depth]

    docs_by_line = defaultdict(set)
    for text in texts.values():
        for line in filter(None, map(words_of, text.split("\n"))):
            docs_by_line[tuple(line)].add(text)
    support = Counter()
    for line, docs in docs_by_line.items():
        leaf_key = get_leaf_key(line)
        for field in enumerate(mask_numbers(line)):
            support[leaf_key, field] += len(docs) * (field[1] != "<*>")

    templates, docs_by_template = {}, defaultdict(set)
    for line, docs in docs_by_line.items():
        tokens, leaf_key = mask_numbers(line), get_leaf_key(line)
        counts = [support[leaf_key, field] for field in enumerate(tokens)]
        num_words = len(tokens) - tokens.count("<*>")
        baseline_support = sorted(counts)[
            -ceil(max(num_words * rules.similarity, len(tokens) / 2))
        ]
        is_constant = [
            count >= rules.min_documents and 2 * count > baseline_support
            for count in counts
        ]
        template_tokens = [
            token if keep else "<*>"
            for token, keep in zip(tokens, is_constant, strict=True)
        ]
        templates[line] = leaf_key, *(
            template_tokens if baseline_support >= rules.min_documents else line
        )
        docs_by_template[templates[line]] |= docs

    def should_keep(line):
        return (
            len(docs_by_template[templates.get(tuple(words_of(line)))])
            < rules.min_documents
        )

    return {
        doc_id: "\n".join(filter(should_keep, text.split("\n")))
        for doc_id, text in texts.items()
    }


def body(seed, num_words=12):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(num_words))


def test_numbers_and_rare_words_become_template_wildcards(spark):
    rows = [
        (
            n,
            f"Page {n} of 12\n{body(n)}\nPosted in news by {NAMES[n % 6]} for our readers",
        )
        for n in range(24)
    ]
    template_lines_df = find_template_lines(documents(spark, rows), RULES)
    assert collect_sorted_rows(template_lines_df.drop("key").distinct()) == [
        (0, "Page <*> of <*>", 24),
        (2, "Posted in news by <*> for our readers", 24),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_drops_only_templates_meeting_distinct_document_threshold(spark):
    notice = "All rights reserved."
    long_text = "\n".join(body(-n, 300) for n in range(1, 200))
    changed = {
        1: (f"{notice}\n\n{body(1)}\n{notice}", f"\n{body(1)}"),
        2: (f" All  rights\treserved.\r\n{body(2)}\n", f"{body(2)}\n"),
        3: (f"{long_text}\n{notice}", long_text),
        None: (notice, ""),
    }
    long_line = body(99, 60_000)
    changed |= {
        4 + n: (f"{body(4 + n)}\n{long_line} {NAMES[n]}", body(4 + n)) for n in range(3)
    }
    unchanged = [(10 + n, f"It was a {body(10 + n)}\n{n} 17 4.5") for n in range(5)]
    unchanged += [
        (20, "chorus\n" * 9),
        (21, "in two\nx"),
        (22, "in two\ny"),
        (23, None),
        (24, ""),
    ]
    unchanged += [(25, "a repeated row")] * 4
    rows = [(doc_id, before) for doc_id, (before, _) in changed.items()] + unchanged
    cleaned_df = drop_template_lines(documents(spark, rows), RULES)
    actual = collect_sorted_rows(cleaned_df)
    expected = [(doc_id, after) for doc_id, (_, after) in changed.items()] + unchanged
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert [row[2:] for row in actual if row[0] in (1, 23, 24)] == [
        (4, 2),
        (0, 0),
        (0, 0),
    ]
    assert "Python" not in get_query_plan(cleaned_df) and "Arrow" not in get_query_plan(
        cleaned_df
    )


def test_drops_only_boilerplate_from_heavily_duplicated_article(spark):
    article = f"{body(1)}\n{body(2)}"
    footer = "All rights reserved."
    duplicate_rows = [(n, f"{article}\n{footer}") for n in range(50)]
    unique_rows = [(n, f"{body(n)}\n{footer}") for n in (50, 51)]
    cleaned_df = drop_template_lines(
        documents(spark, duplicate_rows + unique_rows), RULES
    )
    assert Counter(row.text for row in cleaned_df.collect()) == {
        article: 50,
        body(50): 1,
        body(51): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()


def test_sample_output_matches_reference_implementation(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    actual = dict(
        row[:2] for row in queries.remove_template_lines(spark, sample_dir).collect()
    )
    assert actual == reference_line_dedup(texts, TemplateRules()) != texts
