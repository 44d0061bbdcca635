"""Test PII detection against a Python regex reference implementation. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

from mendwatch.llm.personal_data import (
    find_personal_data,
    personal_data_report,
    redact_personal_data,
)
from tests.llm.corpus import create_corpus_df, make_documents, read_rows, write_corpus

CARD_NUMBER = "4111111111111111"


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[str]:
    candidates = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in candidates
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


def test_basic_pii_types_match_reference_on_sample_and_fuzzed_data(
    spark, sample_dir, tmp_path
):
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "1.2.3.4",
        "256",
        "000000000007",
        "+49 30",
        *"@._-+ ()\n0159aZé😀",
        "a@b.c_d@e.f",
    ]
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ]
    rows = make_documents(
        [*(row["text"] for row in read_rows(sample_dir)), *fuzzed_texts, None]
    )
    results = sorted(
        personal_data_report(spark, write_corpus(tmp_path, rows)).collect()
    )
    for row, result in zip(rows, results, strict=True):
        spans = find_reference_spans(row["text"])
        counts = Counter(span.partition(":")[0] for span in spans)
        assert result[1:6] == (
            *(counts[kind] for kind in REFERENCE_DETECTORS),
            sha256(",".join(spans).encode()).hexdigest(),
        ), row
        assert result.spans.startswith(",".join(spans))


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        "﻿😀 ann@example.org﻿, 😀 192.0.2.1.": "﻿😀 [EMAIL]﻿, 😀 [IP].",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay GB83 WEST 1234 5698 7654 33 now": None,
        "BE68 5390 0754 7034 BIC MADEBEUP": "[IBAN] BIC MADEBEUP",
        "ES9121000418450200051332 2024 EUR": "[IBAN] 2024 EUR",
        "BE69 5390 0754 7034 BIC MADEBEUP": None,
        "ann [at] example [dot] org or bo(AT)example.org.": "[SPELT_EMAIL] or [SPELT_EMAIL].",
        "we meet (at) noon. Then": None,
        "4111 1111 1111 1111 and 4111 1111 1111 1112": "[CARD] and 4111 1111 1111 1112",
        f"192.0.2.1 {CARD_NUMBER}": "[IP] [ADJOINED_CARD]",
        f"+1 (208) 555-0177 {CARD_NUMBER}": "[AREA_PHONE] [ADJOINED_CARD]",
        "Telefon: 030 1234 5678": "Telefon: [LOCAL_PHONE]",
        "we sold 030 1234 5678": None,
        "hers is 123-45-6789": "hers is [SSN]",
        "order 123-45-6789 or 000-45-6789": None,
        "12345678Z, not 12345678A": "[DNI], not 12345678A",
        "née le 01/02/1990": "née le [BIRTH_DATE]",
        "signed 01/02/1990 at 10:30:15": None,
        "from 2001:db8::8a2e:370": "from [IPV6]",
        f"{CARD_NUMBER}@example.org": "[EMAIL]",
    }
    results = sorted(
        redact_personal_data(
            create_corpus_df(spark, make_documents(list(cases)))
        ).collect()
    )
    assert [row.text for row in results] == [
        redacted or original for original, redacted in cases.items()
    ]
    assert all(row.n_chars == len(row.text) for row in results)


def test_context_adjusts_score_without_dropping_basic_pii_span(spark):
    docs_df = create_corpus_df(
        spark, make_documents(["client 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"])
    )
    assert [
        row.spans[0].score for row in sorted(find_personal_data(docs_df).collect())
    ] == [1.0, 0.8, 0.55]


def test_handles_long_repetitive_text_and_many_spans(spark):
    texts = [
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "x@" + "b." * 50_000 + "c",
        "é a@b.c " * 20_000,
    ]
    results = sorted(
        redact_personal_data(create_corpus_df(spark, make_documents(texts))).collect()
    )
    assert [row.text for row in results] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_leaves_edge_case_rows_unchanged(odd_docs):
    redacted_df = redact_personal_data(odd_docs)
    assert redacted_df.columns == odd_docs.columns
    assert Counter(redacted_df.drop("n_chars").collect()) == Counter(
        odd_docs.drop("n_chars").collect()
    )
    assert [row.spans for row in find_personal_data(odd_docs).collect()] == [
        []
    ] * odd_docs.count()


def test_handles_empty_input(no_docs):
    assert redact_personal_data(no_docs).collect() == []
