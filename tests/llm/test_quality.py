import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fleetlens.llm.quality import QualityLimits, apply_quality_rules
from fleetlens.llm.queries import quality_verdicts
from tests.llm.support import (
    assert_ignores_conflicting_columns,
    documents,
    edge_case_rows,
    prose,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_verdicts(rows):
    def normalize_line(line):
        return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))

    texts_by_host = defaultdict(set)
    for _, text, _, host in rows:
        texts_by_host[host].add(text or "")
    line_counts = Counter(
        (host, line)
        for host in texts_by_host
        for text in texts_by_host[host]
        for line in set(map(normalize_line, text.split("\n")))
    )

    def is_boilerplate(host, line):
        count = line_counts[host, normalize_line(line)]
        return split_words(line) and (
            count > 20 or (count >= 3 and 100 * count > 5 * len(texts_by_host[host]))
        )

    for doc_id, text, _, host in rows:
        metrics = reference_metrics(text)
        cleaned_text = text and "\n".join(
            line for line in text.split("\n") if not is_boilerplate(host, line)
        )
        base_failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        has_enough_words = (
            len(split_words(cleaned_text)) >= 20
            and 100 * len(split_words(cleaned_text)) >= 30 * metrics[0]
        )
        yield doc_id, cleaned_text, *metrics, base_failed, not base_failed and has_enough_words


def verdicts(spark, rows):
    columns = "doc_id text n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return Counter(
        map(
            tuple, apply_quality_rules(documents(spark, rows)).select(columns).collect()
        )
    )


def test_sample_document_verdicts_match_reference(spark, small_dir):
    table = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert verdicts(spark, rows) == Counter(reference_verdicts(rows))


@pytest.mark.parametrize("host", ["host", None])
def test_handles_edge_case_rows(spark, host):
    footer_rows = [
        (100 + number, f"{prose(f'page {number}')}\n\nPage {number}  OF 12")
        for number in range(8, 12)
    ]
    repetitive_rows = [
        (200, "a " * 9),
        (201, "a " * 8),
        (202, "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8"),
    ]
    rows = [
        (*row, None, host) for row in edge_case_rows() + footer_rows + repetitive_rows
    ]
    assert verdicts(spark, rows) == Counter(reference_verdicts(rows))


def test_boilerplate_is_detected_per_host(spark):
    notice = prose("notice", words=30, per_line=30)
    rows = [(doc_id, f"{notice}\n{prose(doc_id)}", "en", "busy") for doc_id in range(4)]
    rows += [
        (4, f"{notice}\nlittle else", "en", "busy"),
        (5, f"{notice}\nlittle else", "en", "quiet"),
    ]
    limits = QualityLimits(max_line_documents=4, max_line_percent=100)
    result = (
        apply_quality_rules(documents(spark, rows), limits=limits)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        *map(prose, range(4)),
        "little else",
        rows[5][1],
    ]
    assert [(row.depleted, row.kept) for row in result[3:]] == [
        (False, True),
        (True, False),
        (False, True),
    ]


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    result_df = apply_quality_rules(
        documents(spark, [(doc_id, prose(1)) for doc_id in range(50)])
    )
    assert result_df.filter("kept").count() == 50


def test_verdicts_query_does_not_shuffle_text_column(spark, tiny_dir, capsys):
    quality_verdicts(spark, tiny_dir).explain("formatted")
    exchanges = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if re.match(r"\(\d+\) Exchange", node)
    ]
    assert exchanges and not any(re.search(r"\btext#", node) for node in exchanges)


def test_ignores_conflicting_columns(spark):
    assert_ignores_conflicting_columns(
        apply_quality_rules,
        documents(spark, [(n, f"menu\n{prose(n)}") for n in range(5)]),
    )
