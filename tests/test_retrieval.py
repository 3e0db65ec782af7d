"""Tests for page parsing, chunking, search and question answering against brute-force Python references."""

import gzip
import html
import json
import re
import zlib
from contextlib import suppress
from datetime import date
from html.parser import HTMLParser
from itertools import pairwise

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from tallyloom.operators.retrieval.chunking import (
    chunk_by_tokens,
    chunk_recursive,
    truncate_at_marker,
)
from tallyloom.operators.retrieval.context import (
    reorder_long_context,
    merge_vector_stores,
    pack_context,
)
from tallyloom.operators.retrieval.models import (
    Models,
    SubwordCounter,
    count_spaced_words,
)
from tallyloom.operators.text.pages import find_reachable_pages
from tallyloom.plans.documents import (
    chat,
    conversations,
    evaluation,
    papers,
    search,
    sites,
)
from tallyloom.runtime import ARROW_BATCH_BYTES_KEY
from tallyloom.sources.tables import read_table
from tests.helpers import (
    assert_rows_equal,
    get_latest_payloads,
    query_duckdb,
    make_table_df,
    to_row_tuples,
    make_upload_rows,
    write_tables,
)


def vector(text: str) -> np.ndarray:
    buckets = [
        zlib.crc32(word.lower().encode()) % 64
        for word in re.findall("[A-Za-z0-9]+", text or "")
    ]
    return np.bincount(np.array(buckets, int), minlength=64)


def rank_by_cosine_distance(question: str, store: dict) -> list[tuple]:
    """Return (key, cosine distance to the question) pairs for a vector store, nearest first."""
    q = vector(question)
    distances = [
        (key, 1 - q @ v / np.sqrt((q @ q) * (v @ v)))
        for key, v in store.items()
        if q.any() and v.any()
    ]
    return sorted(distances, key=lambda hit: (round(hit[1], 9), hit[0]))


def page_text(url: str, markup: str) -> str:
    stripped = re.sub(
        r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[a-z/!][^>]*>", " ", markup
    )
    body = re.sub("[ \t\n\r\f\v\xa0]+", " ", html.unescape(stripped)).strip(" ")
    return re.sub("[/_-]", " ", url.split("://", 1)[-1]) + ". " + body


class PageParser(HTMLParser):
    """Collect a page's link targets and the cells in each row of its first table body."""

    def __init__(self, payload: bytes):
        super().__init__()
        self.hrefs = []
        self.rows = []
        self.bodies = 0
        self.open = set()
        self.feed(payload.decode())

    def handle_starttag(self, tag, attrs):
        self.open.add(tag)
        self.bodies += tag == "tbody"
        self.hrefs += [value for name, value in attrs if (tag, name) == ("a", "href")]
        if self.bodies == 1 and "tbody" in self.open:
            if tag == "tr":
                self.rows.append([])
            elif tag == "td":
                self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.open.discard(tag)

    def handle_data(self, data):
        if self.bodies == 1 and {"tbody", "td"} <= self.open:
            self.rows[-1][-1] += data


def test_page_text(spark, data_dir):
    pages = to_row_tuples(
        query_duckdb(data_dir, "FROM pages WHERE url IS NOT NULL AND html IS NOT NULL")
    )
    texts = {page_id: page_text(url, markup) for page_id, url, markup in pages}
    expected = [
        (i, text, len(re.findall("[^ ]+", text)), "enable JavaScript" in text)
        for i, text in texts.items()
    ]
    assert_rows_equal(
        sites.page_text_extraction(spark, data_dir).drop("title"), expected
    )
    counts, _ = np.histogram([row[2] for row in expected], 10)
    bins_df = sites.page_token_histogram(spark, data_dir).select("bin_no", "n_values")
    assert_rows_equal(bins_df, [(bin_no, n) for bin_no, n in enumerate(counts) if n])


def test_links_tables_and_crawl_match_html_parser(spark, medium):
    pages = {
        url: PageParser(payload)
        for url, payload in get_latest_payloads(medium, "site").items()
    }
    links = set()
    for url, page in pages.items():
        for href in page.hrefs:
            target = (
                href
                if re.match("https?://", href)
                else f"https://{url.split('/')[2]}/{href.removeprefix('/')}"
            )
            if target.split("/")[2] == url.split("/")[2] and not href.startswith(
                ("#", "mailto:")
            ):
                links.add((url, target.removesuffix("/")))
    assert_rows_equal(
        sites.site_link_graph(spark, medium),
        [(*link, link[1] in pages) for link in links],
    )

    cells = [
        (url, i, row[0].strip())
        for url, page in pages.items()
        for i, row in enumerate(page.rows)
        if i and row
    ]
    assert_rows_equal(sites.page_table_first_column(spark, medium), cells)

    depths = {url: 0 for url in pages if url.count("/") == 2}
    while frontier := {
        b: depths[a] + 1
        for a, b in links
        if a in depths and b in pages and b not in depths
    }:
        depths |= frontier
    assert_rows_equal(
        sites.site_crawl(spark, medium),
        [(url, url.split("/")[2], depth) for url, depth in depths.items()],
    )


def test_parses_irregular_markup(spark, tmp_path):
    # Synthetic page with every attribute quoting style, hrefs that must be ignored, and a table without end tags.
    markup = """<A title="href='no'>" HREF='/one/'>1</A><a data-href="no" href=two>2</a><abbr href="no"><a href="">
        <script>"<a href='no'>"</script><a href="https://h.example.org/no"><a href = "http://h.example/three">
        <TBODY><tr><td>head<tr><th>skip<tr><th>x<TD class=c> a<b>&amp;lt;</b>\n<td>b<tr><td></table>
        <tbody><tr><tr><td>no"""
    input_dir = write_tables(
        tmp_path, stored_files=make_upload_rows("site", {"https://h.example": markup})
    )
    targets = [
        "https://h.example/one",
        "https://h.example/two",
        "https://h.example",
        "http://h.example/three",
    ]
    assert_rows_equal(
        sites.site_link_graph(spark, input_dir).select("target"), zip(targets)
    )
    assert_rows_equal(
        sites.page_table_first_column(spark, input_dir).drop("url"),
        [(2, "a&lt;"), (3, "")],
    )


def test_partitioning_a_site_preserves_crawl_depths(spark):
    edges = [("big", f"p{i}", f"p{(i + 1) % 19}") for i in range(19)] + [
        ("big", "orphan", "p3"),
        ("small", "s", "t"),
    ]
    links_df = spark.createDataFrame(edges, "host string, source string, target string")
    seeds_df = spark.createDataFrame(
        [("big", "p0"), ("small", "s"), ("bare", "b")], "host string, url string"
    )
    expected = [("big", f"p{i}", i) for i in range(19)] + [
        ("small", "s", 0),
        ("small", "t", 1),
        ("bare", "b", 0),
    ]
    assert_rows_equal(find_reachable_pages(links_df, seeds_df, task_links=5), expected)
    assert_rows_equal(find_reachable_pages(links_df, seeds_df), expected)


@pytest.mark.parametrize(
    "text, chunks",
    [
        ("a  b. c", ["a  b. c"]),
        ("a b c. d e f. g h i", ["a b c. d e f.", "g h i."]),
        ("1 2 3 4 5 6 7 8. a b. 1 2 3 4 5 6 7 8. c", ["a b.", "c."]),
    ],
)
def test_chunk_by_tokens_packs_sentences(spark, text, chunks):
    actual = (
        spark.range(1)
        .select(chunk_by_tokens(lit(text), count_spaced_words, 7))
        .first()[0]
    )
    assert actual == [(chunk, len(chunk.split())) for chunk in chunks]


def test_chunk_by_tokens_supports_subword_tokenizer(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    ).save(str(tmp_path / "v.json"))
    chunks = chunk_by_tokens(
        lit("ababa. bb"), SubwordCounter(str(tmp_path / "v.json")), 3
    )
    assert spark.range(1).select(chunks).first()[0] == [("ababa.", 3), ("bb.", 2)]


@pytest.mark.parametrize(
    "text, chunks",
    [
        ("aa bb cc dd ee ff", ["aa bb cc", "cc dd ee", "ee ff"]),
        ("abcdefghijklmno", ["abcdefghij", "hijklmno"]),
        ("one\n\ntwo, three, four\n\nx", ["one", "two", ", three", ", four"]),
        ("𝑥" * 10, ["𝑥" * 10]),
        ("", []),
    ],
)
def test_chunk_recursive_splits_on_highest_priority_separator(spark, text, chunks):
    assert (
        spark.range(1)
        .select(chunk_recursive(lit(text), size=10, overlap=3, min_chars=1))
        .first()[0]
        == chunks
    )


def test_site_chunks_keep_all_sentences_within_token_limit(spark, medium):
    payloads = get_latest_payloads(medium, "site")
    chunks = sites.site_index_build(spark, medium).orderBy("chunk_no").toPandas()
    assert set(chunks.url) == {
        row.url for row in sites.site_crawl(spark, medium).collect()
    }
    assert chunks.n_tokens.tolist() == [len(text.split()) for text in chunks.chunk_text]
    assert chunks.n_tokens.max() <= 500
    for url, page_chunks in chunks.groupby("url"):
        text = page_text(url, payloads[url].decode())
        filtered_text = (
            ". ".join(
                sentence
                for sentence in text.split(". ")
                if len(sentence.split()) <= 500
            )
            + "."
        )
        assert " ".join(page_chunks.chunk_text) == (
            text if len(text.split()) <= 500 else filtered_text
        )


def test_long_pages_are_indexed_in_small_batches(spark, tmp_path, output):
    def measure_batch(texts):
        batch_limit = TaskContext.get().getLocalProperty(ARROW_BATCH_BYTES_KEY) or "inf"
        return [[len(text), sum(map(len, texts)), float(batch_limit)] for text in texts]

    # Synthetic 3 MB page in which each sentence fills one chunk.
    page = ". ".join(["word " * 299 + "end"] * 2_000)
    input_dir = write_tables(
        tmp_path, stored_files=make_upload_rows("site", {"https://h.example": page})
    )
    files_df = read_table(spark, input_dir, "stored_files")
    chunks = sites.run_site_index(files_df, output, Models(embedder=measure_batch))[
        "chunks"
    ].collect()
    lengths, batch_sizes, batch_limits = np.array([row.vector for row in chunks]).T
    assert len(chunks) == 2_000 and lengths.tolist() == [
        len(row.chunk_text) for row in chunks
    ]
    assert batch_sizes.max() <= 1 << 20 and batch_limits.max() <= 2 << 20


def test_same_url_on_different_hosts_is_crawled_separately(spark):
    hosts = [f"h{i}" for i in range(20)]
    links_df = spark.createDataFrame(
        [(host, "a", "b") for host in hosts],
        "host string, source string, target string",
    )
    seeds_df = spark.createDataFrame(
        [("h0", "a"), ("h1", "b")], "host string, url string"
    )
    assert_rows_equal(
        find_reachable_pages(links_df, seeds_df),
        [("h0", "a", 0), ("h0", "b", 1), ("h1", "b", 0)],
    )


def test_site_contexts_fill_token_budget_in_rank_order(spark, medium):
    chunks = {
        (url, chunk_no): (text, n)
        for url, chunk_no, text, n in sites.site_index_build(spark, medium).collect()
    }
    store = {key: vector(text) for key, (text, _) in chunks.items()}
    expected = []
    for item_id, question in to_row_tuples(query_duckdb(medium, "FROM benchmark")):
        hits = [chunks[key] for key, _ in rank_by_cosine_distance(question, store)]
        cumulative_tokens = np.cumsum([n + 4 for _, n in hits])
        count = int((cumulative_tokens <= 1800).sum())
        expected.append(
            (
                item_id,
                count,
                int(cumulative_tokens[count - 1]),
                "\n\n###\n\n".join(text for text, _ in hits[:count]),
            )
        )
    assert_rows_equal(
        sites.site_question_answering(spark, medium).drop("answer"), expected
    )


def test_context_token_budget_is_inclusive(spark):
    hits_df = spark.createDataFrame(
        [(1, 1, "a", 900), (1, 2, "b", 892), (1, 3, "c", 1)],
        "id int, rank_no int, chunk_text string, n_tokens int",
    )
    assert_rows_equal(
        pack_context(hits_df, ["id"], 1800), [(1, 2, 1800, "a\n\n###\n\nb")]
    )


def test_reorder_long_context_puts_least_relevant_hits_in_middle(spark):
    actual = (
        spark.range(1)
        .select(
            *[reorder_long_context(lit(list(range(1, n + 1)))) for n in range(1, 5)]
        )
        .first()
    )
    assert list(actual) == [[1], [2, 1], [1, 3, 2], [2, 4, 3, 1]]


def load_readable_papers(data_dir) -> dict[str, dict]:
    papers_by_path = {}
    for path, payload in get_latest_payloads(data_dir, "papers").items():
        try:
            papers_by_path[path] = json.loads(payload)
        except ValueError:
            continue
    return papers_by_path


@pytest.fixture(scope="module")
def passages(spark, medium):
    return (
        papers.paper_store_build(spark, medium)
        .orderBy("file_path", "chunk_no")
        .collect()
    )


def reference_chunks(text: str, separators: list[str]) -> list[str]:
    """Chunk text recursively using character offsets instead of tracking running lengths."""
    while separators and separators[0] not in text:
        separators = separators[1:]
    split_offsets = [
        match.start()
        for match in re.finditer(re.escape(separators[0]) if separators else "", text)
    ]
    chunks, starts = [], []
    for start, end in pairwise(sorted({0, *split_offsets, len(text)})):
        if starts and (end - starts[0] > 1000 or end - start >= 1000):
            chunks.append(text[starts[0] : start])
            starts = [
                offset
                for offset in starts
                if start - offset <= 100 and end - offset <= 1000
            ]
        if end - start >= 1000:
            chunks += reference_chunks(text[start:end], separators[1:])
        else:
            starts.append(start)
    return chunks + [text[offset:] for offset in starts[:1]]


def test_passages_match_reference_chunking(spark, large):
    expected = []
    for path, paper in load_readable_papers(large).items():
        chunks = reference_chunks(
            paper.get("text", "").split("References")[0],
            ["\n\n", "\n", ".", ";", ",", " "],
        )
        valid_chunks = [chunk.strip() for chunk in chunks if len(chunk.strip()) > 200]
        expected += [
            (path, chunk_no, paper.get("metadata", {}).get("title"), text)
            for chunk_no, text in enumerate(valid_chunks)
        ]
    assert_rows_equal(papers.paper_store_build(spark, large), expected)


def test_paper_contexts_quote_four_nearest_passages(spark, medium, passages):
    store = {row: vector(row.chunk_text) for row in passages}
    expected = []
    for item_id, question in to_row_tuples(query_duckdb(medium, "FROM benchmark")):
        hits = [row for row, _ in rank_by_cosine_distance(question, store)]
        expected.append(
            (
                item_id,
                4,
                "".join(
                    f"[Quote from {hits[i].title or 'Document'}] {hits[i].chunk_text}\n"
                    for i in (1, 3, 2, 0)
                ),
            )
        )
    assert_rows_equal(
        papers.paper_question_answering(spark, medium).drop("answer"), expected
    )


def test_catalog_lists_every_paper_once(spark, medium, passages):
    counts = {row.file_path: row.chunk_no + 1 for row in passages}
    metadata = {
        path: paper.get("metadata", {})
        for path, paper in load_readable_papers(medium).items()
        if path in counts
    }
    expected = [
        (
            "metadata",
            path,
            counts[path],
            "\n".join(f"{key}: {value}" for key, value in sorted(entries.items())),
        )
        for path, entries in metadata.items()
    ]
    for start in range(0, len(counts), 20):
        batch = list(counts)[start : start + 20]
        titles = "".join(
            f"\n - {metadata[path].get('title', 'Unknown')}" for path in batch
        )
        expected.append(
            (
                "catalog",
                batch[0],
                sum(map(counts.get, batch)),
                "Available Documents:" + titles,
            )
        )
    assert_rows_equal(papers.paper_catalog_chunks(spark, medium), expected)


def test_chunk_pairs_contain_two_distinct_recent_chunks(spark, medium, passages):
    published = {
        path: paper.get("metadata", {}).get("published", "")
        for path, paper in load_readable_papers(medium).items()
    }
    recent_chunks = {
        row[:2]: row.chunk_text
        for row in passages
        if published[row.file_path] > "2023-03-02"
    }
    pairs = evaluation.fresh_chunk_pairs(spark, medium).orderBy("pair_no").collect()
    assert [pair[:2] for pair in pairs] == [
        (pair_no, len(recent_chunks)) for pair_no in range(1, 6)
    ]
    assert all(
        pair[2:4] != pair[4:6]
        and recent_chunks[pair[2:4]] in pair.prompt
        and recent_chunks[pair[4:6]] in pair.prompt
        for pair in pairs
    )


def test_paper_answers_report_failures_and_write_conversation_memory(
    spark, medium, output
):
    def generate_or_fail(prompt: str) -> str:
        if "refuse this" in prompt:
            raise TimeoutError("no reply")
        return " fine "

    store_df = papers.run_paper_store(
        spark, read_table(spark, medium, "stored_files"), output
    )["store"]
    assert {row.kind for row in store_df.collect()} == {
        "passage",
        "catalog",
        "metadata",
    }
    # Synthetic questions: one that makes the generator fail, one with no words, and one with null text.
    questions_df = make_table_df(
        spark,
        "benchmark",
        [
            {"item_id": 1, "text": "refuse this"},
            {"item_id": 2, "text": "??"},
            {"item_id": 3},
        ],
    )
    outputs = papers.run_paper_answers(
        spark, store_df, questions_df, output, Models(generator=generate_or_fail)
    )
    assert_rows_equal(
        outputs["answers"].select("item_id", "n_hits", "answer"),
        [(1, 4, ""), (2, 0, "fine"), (3, 0, "fine")],
    )
    assert_rows_equal(outputs["failures"], [(1, "TimeoutError: no reply")])
    assert spark.read.parquet(f"{output}/memory").count() == 5


def test_merge_vector_stores_rejects_dimension_mismatch(spark):
    stores = [spark.range(1).select(lit([0.5] * dim).alias("vector")) for dim in (2, 3)]
    with pytest.raises(ValueError, match="2 and 3 dimensions"):
        merge_vector_stores(stores)
    with pytest.raises(PySparkException, match="2 and 3 dimensions"):
        merge_vector_stores(stores, width=2).collect()


def test_retrieval_outperforms_baseline(spark, medium):
    scores = {
        row.route: row
        for row in evaluation.answer_quality_evaluation(spark, medium).collect()
    }
    assert scores["basic"].n_questions == scores["retrieval"].n_questions == 25
    assert scores["basic"].score == 0 < scores["retrieval"].score


def test_malformed_questions_score_zero(spark, medium, output):
    models = Models(examiner=lambda prompt: "no blank line", judge=lambda prompt: "[2]")
    outputs = evaluation.run_evaluation(
        spark,
        read_table(spark, medium, "stored_files"),
        output,
        models,
        3,
        date(2020, 1, 1),
    )
    assert_rows_equal(
        outputs["scores"],
        [(route, 3, 3, 0, 0.0, False) for route in ("basic", "retrieval")],
    )


def test_judge_score_summary_handles_corrupt_logs(spark, tmp_path):
    # Synthetic logs with deliberately malformed lines and a truncated file.
    valid = {"route": "rag", "pair": "q\n\na", "verdict": "so [2]"}
    entries = [
        valid,
        valid,
        valid,
        valid | {"pair": "q\na"},
        valid | {"verdict": None},
        valid | {"route": None},
        [valid],
    ]
    lines = [
        *map(json.dumps, entries),
        json.dumps(valid)[:-1],
        json.dumps(valid) + " x",
        "",
        json.dumps(valid | {"route": "RAG"}),
    ]
    log = gzip.compress("\n".join(lines).encode())
    input_dir = write_tables(
        tmp_path,
        stored_files=make_upload_rows(
            "evals", {"/whole": log, "/cut": log[:-4], "/plain": lines[0]}
        ),
    )
    expected = [
        ("/whole", "rag", 5, 1, 3, 0.6, False),
        ("/whole", "RAG", 1, 0, 1, 1.0, True),
    ]
    assert_rows_equal(evaluation.judge_score_summary(spark, input_dir), expected)


def test_judge_score_summary_matches_sequential_reference(spark, large):
    outcomes_by_run = {}
    for path, payload in get_latest_payloads(large, "evals").items():
        with suppress(EOFError):
            for line in gzip.decompress(payload).splitlines():
                with suppress(ValueError):
                    entry = json.loads(line)
                    outcome = (
                        "[2]" in (entry["verdict"] or "")
                        if "\n\n" in (entry["pair"] or "")
                        else None
                    )
                    outcomes_by_run.setdefault((path, entry["route"]), []).append(
                        outcome
                    )
    expected = [
        (*run, len(outcomes), outcomes.count(None), outcomes.count(True))
        for run, outcomes in outcomes_by_run.items()
        if run[1]
    ]
    assert_rows_equal(
        evaluation.judge_score_summary(spark, large).drop("score", "passed"), expected
    )


def test_nearest_documents(spark, data_dir):
    store = {
        doc_id: vector(text)
        for doc_id, text in to_row_tuples(
            query_duckdb(data_dir, "SELECT doc_id, text FROM documents")
        )
    }
    questions = to_row_tuples(query_duckdb(data_dir, "FROM benchmark"))
    expected = [
        (item_id, rank, *hit)
        for item_id, text in questions
        for rank, hit in enumerate(rank_by_cosine_distance(text, store)[:4], start=1)
    ]
    assert_rows_equal(search.question_nearest_documents(spark, data_dir), expected)


def test_conversation_memory_and_history_retrieval(spark, data_dir):
    turns = to_row_tuples(
        query_duckdb(
            data_dir,
            "FROM conversations WHERE text IS NOT NULL AND role IN ('user', 'assistant') ORDER BY role, text",
        )
    )
    turns_by_conv, expected_memories = {}, []
    for conv_id, turn, role, text in turns:
        memory = (
            f"{'User' if role == 'user' else 'Agent'} previously responded with {text}"
        )
        expected_memories.append((conv_id, turn, memory, vector(memory).tolist()))
        if turn is not None:
            turns_by_conv.setdefault(conv_id, {}).setdefault(
                turn, (role, text, vector(memory))
            )
    assert_rows_equal(
        conversations.conversation_memory_stream(spark, data_dir), expected_memories
    )
    expected = []
    for conv_id, conv_turns in turns_by_conv.items():
        for turn, (role, text, _) in conv_turns.items():
            hits = rank_by_cosine_distance(
                text,
                {
                    t: entry[2]
                    for t, entry in conv_turns.items()
                    if t < turn and role == "user"
                },
            )[:4]
            expected += [
                (conv_id, turn, rank, t, 2 * distance)
                for rank, (t, distance) in enumerate(hits, start=1)
            ]
    assert_rows_equal(
        conversations.conversation_history_retrieval(spark, data_dir), expected
    )


def assert_approximate_neighbours(neighbours_df, points: np.ndarray) -> None:
    ids, ranks, neighbour_ids, distances = map(np.array, zip(*neighbours_df.collect()))
    assert (
        len(set(zip(ids, neighbour_ids))) == len(ids) == 4 * len(points)
        and (ids != neighbour_ids).all()
    )
    assert distances == pytest.approx(
        np.linalg.norm(points[ids] - points[neighbour_ids], axis=1), abs=1e-7
    )
    exact_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[:5] for point in points]
    )
    assert (distances <= 1.1 * exact_distances[ids, ranks] + 1e-7).mean() >= 0.9


def test_approximate_neighbours_of_stored_embeddings(spark, large):
    points = np.array(
        query_duckdb(large, "FROM embeddings ORDER BY vec_id")["embedding"].to_pylist()
    )
    assert_approximate_neighbours(
        search.embedding_neighbours_approx(spark, large), points
    )


def test_crawl_finds_shortest_paths_across_partitions(spark):
    edges = np.random.default_rng(15).integers(0, 150, (320, 2)).astype(str).tolist()
    edges, depths = [*edges, ["0", "1"], ["0", "2"], ["0", "3"]], {"0": 0}
    while frontier := {
        b: depths[a] + 1 for a, b in edges if a in depths and b not in depths
    }:
        depths |= frontier
    links_df = spark.createDataFrame(
        [("h", *edge) for edge in edges], "host string, source string, target string"
    )
    result_df = find_reachable_pages(
        links_df,
        spark.createDataFrame([("h", "0")], "host string, url string"),
        task_links=200,
    )
    assert len(depths) > 50
    assert_rows_equal(result_df.drop("host"), depths.items())


def test_site_index_lists_pages_requiring_javascript(spark, output):
    # Synthetic pages.
    pages = {
        "https://h.example": '<a href="/app">',
        "https://h.example/app": "Please enable JavaScript",
    }
    outputs = sites.run_site_index(
        make_table_df(spark, "stored_files", make_upload_rows("site", pages)), output
    )
    assert_rows_equal(outputs["script_pages"], [("h.example", "https://h.example/app")])


def test_truncate_at_marker_can_replace_braces_with_brackets(spark):
    assert (
        spark.range(1)
        .select(truncate_at_marker(lit("{a} References"), square_braces=True))
        .first()[0]
        == "[a] "
    )


def format_quotes(hits: list[tuple[str | None, str]]) -> str:
    reordered = []
    for i, hit in enumerate(reversed(hits)):
        reordered.insert(len(reordered) if i % 2 else 0, hit)
    return "".join(
        f"[Quote from {title or 'Document'}] {text}\n" for title, text in reordered
    )


def test_chat_prompts_include_retrieved_history_and_nearest_passages(
    spark, medium, passages
):
    valid_turn_filter = (
        "text IS NOT NULL AND turn IS NOT NULL AND role IN ('user', 'assistant')"
    )
    store = {row: vector(row.chunk_text) for row in passages}
    turns_by_conv = {}
    expected = []
    for conv_id, turn, role, text in to_row_tuples(
        query_duckdb(
            medium, f"FROM conversations WHERE {valid_turn_filter} ORDER BY role, text"
        )
    ):
        turns_by_conv.setdefault(conv_id, {}).setdefault(
            turn, (role, text, conversations.SPEAKER_PREFIXES[role] + text)
        )
    for conv_id, conv_turns in turns_by_conv.items():
        for turn, text in [
            (turn, text)
            for turn, (role, text, _) in conv_turns.items()
            if role == "user"
        ]:
            history_vectors = {
                t: vector(entry[2]) for t, entry in conv_turns.items() if t < turn
            }
            history = [
                (None, conv_turns[t][2])
                for t, _ in rank_by_cosine_distance(text, history_vectors)[:4]
            ]
            sources = [
                (row.title, row.chunk_text)
                for row, _ in rank_by_cosine_distance(text, store)[:4]
            ]
            prompt = f"History: {format_quotes(history)}\nSources: {format_quotes(sources)}\nQuestion: {text}"
            expected.append((conv_id, turn, len(history), len(sources), prompt))
    assert_rows_equal(
        chat.conversation_question_answering(spark, medium)
        .where("answer != ''")
        .drop("answer"),
        expected,
    )


def test_chat_answers_use_custom_template_and_handle_generator_failure(spark, output):
    def echo(prompt: str) -> str:
        if "refuse" in prompt:
            raise TimeoutError("no reply")
        return prompt

    # Synthetic chat turns, one of which contains a template placeholder.
    turn_rows = [
        (1, "user", "say {context}"),
        (2, "user", "say it"),
        (2, "user", "say it"),
        (3, "user", "refuse"),
    ]
    turns_df = make_table_df(
        spark,
        "conversations",
        [dict(zip(["turn", "role", "text"], row), conv_id=7) for row in turn_rows],
    )
    store_df = spark.createDataFrame([], papers.STORE_SCHEMA)
    memory_df = conversations.build_memories(turns_df)
    outputs = chat.run_chat_answers(
        spark,
        store_df,
        memory_df,
        turns_df,
        output,
        "{input}|{history}{x}",
        Models(generator=echo),
    )
    history = "[Quote from Document] User previously responded with say {context}\n"
    expected = [
        (1, 0, "say {context}|{x}"),
        (2, 1, f"say it|{history}{{x}}"),
        (3, 2, ""),
    ]
    assert_rows_equal(
        outputs["answers"].select("turn", "n_recalled", "answer"), expected
    )
    assert_rows_equal(outputs["failures"], [(7, 3, "TimeoutError: no reply")])
