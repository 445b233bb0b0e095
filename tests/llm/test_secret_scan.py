# All credentials in this file are synthetic test data.

import hashlib
import random
import re
import string
from collections import defaultdict
from pathlib import Path

import pandas
import pyarrow
import pyspark
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, sample_rows
from tests.support import assert_same_rows, collect_rows
from trendspark.llm.queries import secrets_per_document
from trendspark.llm.secret_scan import find_secrets, redact_secrets

FILES_SCHEMA = "doc_id bigint, text string, owner string, repository string"
HEX = "9f3c07b1e5a24d68c0b7f1a93e5d"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text, whole_match=False):
    detectors = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(0 if whole_match else group), kind_index, kind, match.end(group))
        for kind_index, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match.group(group)) >= min_length
    )


def looks_random(word):
    char_classes = re.sub(
        "[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", word))
    )
    n_transitions = sum(
        char_classes.count(transition)
        for transition in ("aA", "a0", "A0", "AAa", "0A", "0a")
    )
    return set(char_classes) >= set("aA0") and 3 * n_transitions >= len(word)


def brute_force(doc_id, text):
    spans = base_spans(text, whole_match=True)
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[1] == kind_index for span in spans) for kind_index in range(3)]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_reference_regexes(spark, corpus_folder):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀",
        "abc",
        HEX,
        HEX[:12],
        "AKIA",
        "Q7" * 4,
    ]
    rows = [(2000 + n, "".join(rng.choices(fragments, k=30))) for n in range(300)]
    rows += [
        (3000, "token=token = abcdefgh"),
        (3001, f"{HEX} " * 5000),
        (3001, HEX),
        (3001, HEX),
        (None, HEX),
    ]
    min_length_secrets = ["AKIA" + "Q7" * 8, HEX[:24], "token=abcdef", "token:abcdef"]
    rows += [
        (4000, f"{boundary}{secret}{boundary}")
        for secret in min_length_secrets
        for boundary in ("", "\n", "😀", "-", "z")
    ]
    rows += EDGE_CASE_ROWS + sample_rows("documents", "doc_id", "text")
    secrets_df = secrets_per_document(spark, corpus_folder(documents=rows))
    assert "Python" not in secrets_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        secrets_df["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"],
        [brute_force(*row) for row in rows],
    )


def test_assignment_span_covers_whole_match(spark, corpus_folder):
    secrets_df = secrets_per_document(
        spark, corpus_folder(documents=[(1, f'😀 my_Token = "{HEX}" token=short')])
    )
    spans = "assign:5:42,hex:14:42"
    assert collect_rows(secrets_df, "spans", "base_sha256") == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
    ]


def test_all_spans_match_reference_using_owner_counts(spark, corpus_folder):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices("ghkmpGHJK2345_", k=rng.randint(19, 26)))
        for _ in range(150)
    ]
    fragments = [
        "token=",
        " ",
        " ",
        " ",
        "\n",
        "é",
        "aB3" * 8 + " ",
        "convertUtf8ToUtf16String ",
    ]
    rows = [
        (
            doc_id,
            "".join(rng.choices([*fragments, *rng.sample(keys, 3)], k=12)),
            "en",
            rng.choice([*"abc", None]),
        )
        for doc_id in range(200)
    ]
    spans, owners = {}, defaultdict(set)
    for doc_id, text, _, owner in rows:
        candidates = [
            match
            for match in re.finditer(r"(?a)[\w-]{20,}", text)
            if looks_random(match[0])
        ]
        spans[doc_id] = sorted(
            base_spans(text)
            + [(match.start(), 3, "owned", match.end()) for match in candidates]
        )
        for start, _, _, end in spans[doc_id]:
            owners[text[start:end]].add(owner)

    def is_reported(text, start, kind_index, end):
        is_covered = any(
            base_start <= start and end <= base_end
            for base_start, _, _, base_end in base_spans(text)
        )
        return kind_index < 3 or (
            len(owners[text[start:end]]) < 3
            and len(set(text[start:end])) >= 6
            and not is_covered
        )

    full_spans = {
        doc_id: sorted(
            base_spans(text, True) + [span for span in spans[doc_id] if span[1] == 3]
        )
        for doc_id, text, _, _ in rows
    }
    expected = [
        (
            doc_id,
            ",".join(
                f"{kind}:{start}:{end}"
                for start, kind_index, kind, end in full_spans[doc_id]
                if is_reported(text, start, kind_index, end)
            ),
        )
        for doc_id, text, _, _ in rows
    ]
    assert sum("owned" in serialized_spans for _, serialized_spans in expected) > 100
    assert_same_rows(
        secrets_per_document(spark, corpus_folder(documents=rows))["doc_id", "spans"],
        expected,
    )


def test_redacts_random_keys_and_preserves_source_code_identifiers(table):
    sources = [
        file
        for package in (pandas, pyarrow, pyspark)
        for file in Path(package.__file__).parent.rglob("*")
    ]
    text = " ".join(
        file.read_text(errors="ignore")
        for file in sources
        if file.suffix in (".py", ".pyx", ".h")
    )
    # Strip string literals: they hold data, including truly random strings, rather than identifiers.
    code = re.sub(r""""[^"\n]*"|'[^'\n]*'""", " ", text)
    identifiers = {
        word for word in re.findall(r"(?a)[\w-]{20,}", code) if not base_spans(word)
    }
    identifiers = sorted(
        word
        for word in identifiers
        if all(re.search(pattern, word) for pattern in ("[0-9]", "[a-z]", "[A-Z]"))
    )
    non_secrets = [
        "convertUtf8ToUtf16String",
        "Base64EncoderFactoryImpl",
        "2020_United_States_presidential_election",
    ]
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet + extra_chars, k=rng.randint(20, 48)))
        for extra_chars in ("", "-_") * 250
    ]

    words = [*non_secrets, *identifiers, *keys]
    redacted_df = redact_secrets(
        table(DOCS_SCHEMA, *enumerate(words)), F.lit("owner"), F.lit("repository")
    )
    output_texts = {text for (text,) in collect_rows(redacted_df, "text")}
    assert len(identifiers) > 200 and output_texts >= set(non_secrets)
    assert len(output_texts & set(identifiers)) >= 0.99 * len(identifiers) and len(
        output_texts & set(keys)
    ) <= 0.1 * len(keys)


def test_owner_count_distinguishes_copied_examples_from_live_credentials(table):
    example_key = "Zq7Lm2Xv9Rt4Kp8Wn3Bd"
    private_key = "Hj5Tc1Ys6Ge0Ua4Nf7Vk"
    files_df = table(
        FILES_SCHEMA,
        *[(n, f"token={HEX} {example_key}", f"owner {n}", "main") for n in range(3)],
        *[
            (
                10 + n,
                f"secret: {HEX[::-1]}! {private_key}",
                "one owner",
                f"repository {n % 2}",
            )
            for n in range(3)
        ],
        *[
            (20 + n, "passwd=k8Hq2zLw", owner, None)
            for n, owner in enumerate(["a", None])
        ],
        (30, "password = your_password_here", "a", "main"),
        (31, f"apikey={private_key[::-1]}", "a", "main"),
    )
    secrets = dict(
        collect_rows(
            find_secrets(files_df, files_df.owner, files_df.repository),
            "doc_id",
            "secrets",
        )
    )
    findings = {
        doc_id: [
            (s["kind"], s["n_repositories"], s["n_owners"], s["verdict"])
            for s in secrets[doc_id]
        ]
        for doc_id in secrets
    }
    assert findings[0] == [("assign", 3, 3, "example"), ("hex", 3, 3, "example")]
    assert findings[10] == [
        ("assign", 2, 1, "live"),
        ("hex", 2, 1, "live"),
        ("owned", 2, 1, "live"),
    ]
    assert findings[20] == [("assign", 2, 2, "shared")]
    assert findings[30] == [("assign", 1, 1, "placeholder")]
    assert findings[31] == [("assign", 1, 1, "live")]


def test_random_word_shared_by_two_owners_is_reported_and_redacted(table):
    word = "Zq7Lm2Xv9Rt4Kp8Wn3Bd"
    files_df = table(
        FILES_SCHEMA,
        (1, f"use {word} here", "a", "main"),
        (2, f"token={word}", "b", "main"),
    )
    secrets = dict(
        collect_rows(
            find_secrets(files_df, files_df.owner, files_df.repository),
            "doc_id",
            "secrets",
        )
    )
    findings = {
        doc_id: [
            (s["kind"], s["start"], s["end"], s["verdict"]) for s in secrets[doc_id]
        ]
        for doc_id in secrets
    }
    assert findings == {
        1: [("owned", 4, 24, "shared")],
        2: [("assign", 6, 26, "shared")],
    }
    redacted_df = redact_secrets(
        files_df, files_df.owner, files_df.repository, marker="#"
    )
    assert_same_rows(redacted_df["doc_id", "text"], [(1, "use # here"), (2, "token=#")])


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(table):
    cases = [
        (f'😀 token = "x.{HEX}.y" é {HEX}', '😀 token = "#" é #'),
        (f"{HEX}\n", "#\n"),
        (f"{HEX}\n", "#\n"),
        ("token = short", "token = short"),
        (None, None),
    ]
    schema = "doc_id bigint, secrets string, text string, key string"
    files_df = table(schema, *[(1, "mine", before, "mine too") for before, _ in cases])
    redacted_df = redact_secrets(
        files_df, F.lit("owner"), F.lit("repository"), marker="#"
    )
    assert redacted_df.columns == files_df.columns
    assert_same_rows(
        redacted_df, [(1, "mine", after, "mine too") for _, after in cases]
    )


def test_redaction_is_exact_at_every_offset_in_long_text(table):
    gaps = [("😀\n é" * 300)[:length] for length in range(1, 600)]
    texts = [HEX.join(gaps), *[f"{gap}{HEX}" for gap in gaps[220:260]]]
    redacted_df = redact_secrets(
        table(DOCS_SCHEMA, *enumerate(texts)),
        F.lit("owner"),
        F.lit("repository"),
        marker="#",
    )
    assert_same_rows(redacted_df, enumerate(text.replace(HEX, "#") for text in texts))


def test_multi_megabyte_blob_is_detected_and_redacted(spark):
    text = F.concat(
        F.lit("é "),
        F.repeat(F.concat(F.lit("Zq7Lm2Xv9"), "id"), 2_000_000),
        F.lit(" é"),
    )
    docs_df = spark.range(0, 1, 1, 1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    assert collect_rows(
        redact_secrets(docs_df, F.lit("owner"), F.lit("repository"))
    ) == [(0, "é <SECRET> é")]
