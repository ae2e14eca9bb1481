import random
import re
from collections import Counter, defaultdict

from offerprep.llm.quality import QualityFilter, QualityRules
from offerprep.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_document_rows,
    words,
)
from tests.tables import read_table, collect_sorted_rows


def reference_quality_filter(rows, rules=QualityRules()):
    def get_nonblank_lines(text):
        return [line for line in (text or "").split("\n") if words(line)]

    def normalise_line(line):
        return re.sub("[0-9]+", "0", " ".join(words(line)).lower())

    def get_page_key(row):
        return row[3], tuple(map(normalise_line, get_nonblank_lines(row[1])))

    def evaluate_word_rules(doc_words):
        ngrams = [
            tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
        ]
        ngram_counts = Counter(ngrams)
        n_repeated_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        )
        return n_repeated_words, len(
            doc_words
        ) < 20 or 100 * n_repeated_words > 30 * len(doc_words)

    def exceeds_removal_limit(removed_lines, lines):
        return 100 * len(
            words(" ".join(removed_lines))
        ) > rules.max_removed_percent * len(words(" ".join(lines)))

    pages_by_line = defaultdict(list)
    pages_over_limit = set()
    ranked_rows = sorted(
        rows,
        key=lambda row: (
            evaluate_word_rules(words(row[1]))[1],
            row[0] is None,
            row[0] or 0,
        ),
    )
    pages = dict.fromkeys(map(get_page_key, ranked_rows))
    for source, lines in pages:
        for line in set(lines):
            pages_by_line[source, line].append((source, lines))
    boilerplate = {
        key: line_pages
        for key, line_pages in pages_by_line.items()
        if len(line_pages) > rules.line_docs_limit
    }
    for source, lines in pages:
        if exceeds_removal_limit(
            [line for line in lines if (source, line) in boilerplate], lines
        ):
            pages_over_limit.add((source, lines))
    canonical_pages = {
        key: line_pages[0]
        for key, line_pages in boilerplate.items()
        if pages_over_limit.issuperset(line_pages)
    }

    for row in rows:
        (doc_id, text, *_), (source, page_lines) = row, get_page_key(row)
        removed_lines = [
            line
            for line in page_lines
            if (source, line) in boilerplate
            and canonical_pages.get((source, line)) != (source, page_lines)
        ]
        doc_words, lines, is_over_limit = (
            words(text),
            get_nonblank_lines(text),
            exceeds_removal_limit(removed_lines, page_lines),
        )
        n_repeated_words, failed = evaluate_word_rules(doc_words)
        yield (
            doc_id,
            len(doc_words),
            sum(map(len, doc_words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            n_repeated_words,
            failed,
            not (failed or is_over_limit),
            len(removed_lines),
            len(words(" ".join(removed_lines))),
            is_over_limit,
        )


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = sort_rows(reference_quality_filter(read_document_rows(sample_dir)))
    assert collect_sorted_rows(document_quality(spark, sample_dir)) == expected
    assert any(row[8] for row in expected) and sum(
        row[7] for row in expected
    ) > 0.8 * len(expected)


def test_handles_edge_case_rows(odd_docs):
    quality_filter = QualityFilter(odd_docs)
    assert collect_sorted_rows(quality_filter.report()) == sort_rows(
        reference_quality_filter(EDGE_CASE_ROWS)
    )
    assert quality_filter.cleaned().dtypes == odd_docs.dtypes
    assert collect_sorted_rows(quality_filter.cleaned(), "doc_id", "text") == [
        EDGE_CASE_ROWS[-2][:2]
    ]


def test_handles_empty_input(no_docs):
    quality_filter = QualityFilter(no_docs)
    assert quality_filter.report().isEmpty() and quality_filter.cleaned().isEmpty()


def test_overlapping_repeated_ngrams_match_reference(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(["a ", "a ", "b\n", "#\r\n", " \n"], k=n)), None, "x")
        for n in range(150)
    ]
    assert collect_sorted_rows(
        QualityFilter(documents(spark, rows)).report()
    ) == sort_rows(reference_quality_filter(rows))


def test_line_frequency_threshold_is_independent_of_host_size(spark):
    texts = [
        f"{generate_text(n, 20)}\n{generate_text(9_000, 40) if n < 6 else ''}"
        for n in range(2_000)
    ]
    rows = [
        (n, texts[n], None, host)
        for host, n_pages in (("small", 10), ("large", 2_000))
        for n in range(n_pages)
    ]
    rejected_df = QualityFilter(documents(spark, rows)).report().filter("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id", "n_removed_lines") == sorted(
        2 * [(n, 1) for n in range(1, 6)]
    )


def test_removes_boilerplate_per_host_and_counts_duplicate_pages_once(spark):
    def make_footer(year):
        return f"Copyright {year}  BY us. {generate_text(99, 30)}"

    rows = [
        *[
            (
                n,
                f"{generate_text(n, 40)}\n\n{make_footer(2000 + n)}\nbye{'!' * n}",
                None,
                "shop",
            )
            for n in range(5)
        ],
        (5, f"Sold out\n{make_footer(1).lower()}", None, "shop"),
        *[
            (n, f"{generate_text(n, 40)}\n{make_footer(n)}", None, "blog")
            for n in range(10, 15)
        ],
        *[(n, generate_text(20, 40), None, "shop") for n in range(20, 30)],
    ]
    expected = [
        *[(n, f"{generate_text(n, 40)}\n\nbye{'!' * n}") for n in range(5)],
        *[row[:2] for row in rows[6:]],
    ]
    assert (
        collect_sorted_rows(
            QualityFilter(documents(spark, rows)).cleaned(), "doc_id", "text"
        )
        == expected
    )


def test_keeps_one_near_duplicate_and_removes_only_its_footer(spark):
    article_lines = [generate_text(n, 20) for n in range(10)]
    footer = generate_text(99, 10)

    def make_variant(line_index):
        return "\n".join(
            f"{line} indeed" if i == line_index else line
            for i, line in enumerate(article_lines)
        )

    view_count_rows = [
        (n, f"{' ' * n}\n".join(article_lines) + f"\n{n} views", None, "news")
        for n in range(10, 16)
    ]
    rows = [(n, f"{make_variant(n)}\n{footer}", None, "blog") for n in range(8)]
    rows.append((9, f"{generate_text(50, 40)}\n{footer}", None, "blog"))
    cleaned_df = QualityFilter(documents(spark, rows + view_count_rows)).cleaned()
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (0, make_variant(0)),
        (9, generate_text(50, 40)),
        *[row[:2] for row in view_count_rows],
    ]


def test_groups_web_pages_by_url_host(spark, sample_dir):
    pages = read_table(sample_dir, "pages")
    rows = [
        (
            page["page_id"],
            re.sub("<[^>]*>", "\n", page["html"]),
            None,
            page["url"].split("/")[2],
        )
        for page in pages
    ]
    report_df = QualityFilter(
        documents(spark, rows).withColumnRenamed("source", "host"), host="host"
    ).report()
    assert (
        collect_sorted_rows(report_df) == sort_rows(reference_quality_filter(rows))
        and report_df.filter("kept AND n_removed_lines > 0").count() > 50
    )
