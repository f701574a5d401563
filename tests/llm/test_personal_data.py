"""All addresses, numbers and handles in these tests are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from math import prod
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from feedgate.llm.jobs import scan_personal_data
from feedgate.llm.personal_data import (
    STRUCTURED_KINDS,
    bootstrap_patterns,
    find_personal_data,
    redact_personal_data,
)
from tests.events import EventLogReader
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    table,
    write_corpus,
)
from tests.tables import collect_sorted_rows

EMAILS = [f"user{n}@mail.example" for n in range(30)]
HANDLES = [f"@handle_{n}" for n in range(8)]
# Handles share a context with emails; one account number shares a second context with handles only.
TEMPLATE_VALUES = {
    "me at {}": EMAILS + HANDLES,
    "account : {}": [*HANDLES, "KD-448-1200"],
    "released on {}": EMAILS[:3] + [f"2024-03-{day}" for day in range(10, 30)],
    "copied by {}": [EMAILS[0]] * 50 + ["build_77"],
}
TEXTS = [
    pattern.format(instance)
    for pattern, instances in TEMPLATE_VALUES.items()
    for instance in instances
]


@pytest.fixture(scope="module")
def model(spark):
    return bootstrap_patterns(make_documents(spark, TEXTS))


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_spans(text: str) -> list[tuple]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    matches = [
        (kind, match)
        for kind, (pattern, _) in detectors.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if detectors[kind][1](match[0], re.sub(r"\D", "", match[0]))
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def reference_report(doc_id: int, text: str | None) -> tuple:
    spans = reference_spans(text or "")
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in STRUCTURED_KINDS]
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_structured_spans_match_reference_without_python_udfs(
    spark, sample_dir, tmp_path
):
    rng = Random(0)
    fragments = [
        "a",
        "@b.c",
        "@",
        ".1",
        ".255",
        ".256",
        ".0007",
        "1",
        "+1",
        "4111 1111",
        "-0000",
        "00",
        *"._+ -()𝒜é\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)] + [
        "a@b.cc_d@e.ff",
        "4111-1111-1111-1111",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *pq.read_table(Path(sample_dir) / "documents.parquet")["text"].to_pylist(),
    ]
    events = EventLogReader(spark)
    report_rows = collect_sorted_rows(
        scan_personal_data(
            spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
        )
    )
    structured_rows = [
        (*row, ",".join(re.findall(r"(?:email|ip|card|phone):\d+:\d+", spans)))
        for *row, spans in report_rows
    ]
    assert structured_rows == [reference_report(*doc) for doc in enumerate(texts)]
    assert all(any(row[column] for row in report_rows) for column in range(1, 5))
    assert not [
        plan for plan in events.plans() if re.search("Python|Arrow|Pandas", plan)
    ]


def test_bootstrap_scores_match_reference_propagation(large_data_spark):
    instance_scores = dict.fromkeys(EMAILS, 1.0)
    for _ in range(3):
        pattern_scores, error_probs = {}, defaultdict(list)
        for pattern, instances in (
            (pattern, set(instances)) for pattern, instances in TEMPLATE_VALUES.items()
        ):
            score = sum(instance_scores.get(instance, 0) for instance in instances) / (
                len(instances) + 1
            )
            if score >= 0.5 and len(instances & set(instance_scores)) >= 3:
                pattern_scores[pattern] = score
                for instance in instances - set(EMAILS):
                    error_probs[instance].append(1 - score)
        discovered = {
            instance: 0.9 * (1 - prod(probs)) for instance, probs in error_probs.items()
        }
        instance_scores |= discovered
    docs = make_documents(large_data_spark, TEXTS)
    model = bootstrap_patterns(docs, n_rounds=3)
    assert dict(
        collect_sorted_rows(model.clues.rows, "clue", "score")
    ) == pytest.approx(pattern_scores | discovered)
    assert set(discovered) == {*HANDLES, "KD-448-1200"}
    flagged = [
        bool(spans)
        for spans in column_by_id(find_personal_data(docs, model), "personal_data")
    ]
    assert flagged == [text.split()[-1] in instance_scores for text in TEXTS]


def test_redacts_unseen_identifiers_and_preserves_other_numbers(spark, model):
    redactions = {
        "𝒜 Reach ME at j.doe_84, or 030 1234 5678.": "𝒜 Reach ME at [CONTEXT], or 030 1234 5678.",
        "Account: 030 1234 5678\ufeff!": "Account: [CONTEXT]\ufeff!",
        "\ufeffanywhere KD-448-1200 stands": "\ufeffanywhere [CONTEXT] stands",
        "+4111 1111 1117 and 10.0.0.1@mail.example": "[PHONE] and [EMAIL]",
    }
    unchanged = [
        *EDGE_CASE_TEXTS,
        "released on 2025-01-01",
        "copied by build_77",
        "meet me at 10 or me at noontime",
    ]
    docs = make_documents(spark, [*redactions, *unchanged]).selectExpr(
        "*", "1 AS personal_data", "2 AS row"
    )
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    assert column_by_id(redacted_df, "text") == [*redactions.values(), *unchanged]


def test_custom_seeds_bootstrap_unstructured_identifiers(spark):
    docs = make_documents(spark, [f"badge number B{n}00777 here" for n in range(5)])
    seeds_df = table(
        spark, "badge string", [("B000777",), ("B100777",), ("B200777",), (None,)]
    )
    model = bootstrap_patterns(docs, seeds=seeds_df)
    assert (
        column_by_id(find_personal_data(docs, model), "personal_data")
        == [[("context", 13, 20)]] * 5
    )


def test_long_texts_avoid_quadratic_time_and_stack_overflow(spark, model):
    n = 150_000
    adversarial_texts = [
        "aa" * n + " @",
        "11" * n,
        "1 " * n + "1x",
        "x@y" + ".z" * n,
        "a-" * n + " 1",
    ]
    result_df = find_personal_data(
        make_documents(spark, [*adversarial_texts, "é a@b.cc " * 40_000]), model
    )
    *adversarial_spans, email_spans = column_by_id(result_df, "personal_data")
    assert list(map(len, adversarial_spans)) == [0, 0, 0, 1, 0]
    assert len(email_spans) == 40_000 and email_spans[-1] == ("email", 359_993, 359_999)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, model):
    rows = [
        (1, "me at x_1234"),
        (1, "me at x_1234"),
        (1, "nothing"),
        (None, "me at x_1234"),
        (None, None),
    ]
    docs = table(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "1 AS personal_data", "2 AS text_key"
    )
    result_df = find_personal_data(docs, model)
    spans = [("context", 6, 12)]
    assert result_df.columns == docs.columns
    assert collect_sorted_rows(result_df, "doc_id", "personal_data") == [
        (None, []),
        (None, spans),
        (1, []),
        (1, spans),
        (1, spans),
    ]
    assert (
        find_personal_data(docs.limit(0), bootstrap_patterns(docs.limit(0))).count()
        == 0
    )
