"""Page extraction, fill-in-the-middle and the Merkle manifest against plain Python."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict

import pytest
from corpora import SCHEMA, corpus
from pyspark.sql import functions as F

from engagement.llm import fill_in_middle, merkle, page_text
from engagement.llm.page_blocks import leaf_blocks
from engagement.llm.sample_pages import sample_pages


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def plain_middle(doc_id, text):
    """One document's row, by slicing a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return (doc_id, len(lines), "plain", None, None, sha(text), sha(text))
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, len(lines), "spm" if spm else "psm", len(prefix), len(middle), sha(out), sha(text))


def test_middles_equal_sliced_lines(spark, tmp_path):
    odd = ["\n", "\n\n\n", "a\r\nb\r\n", "$1 \\E <P\n<S\n>", "has <M> inside\nx", "😀\n𝒳y\n" * 50, "l\n" * 200_000, "w" * 300_000]
    rows = corpus() + [(1000 + k, t, None, None, None) for k, t in enumerate(odd * 4)]
    got = fill_in_middle.transform_documents(spark, write(spark, tmp_path, rows)).collect()
    assert Counter(map(tuple, got)) == Counter(plain_middle(r[0], r[1]) for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_other_units_and_shares(spark):
    docs = spark.createDataFrame([(k, "one two  three four") for k in range(200)], "doc_id long, text string")
    words = fill_in_middle.fill_in_middle(docs, unit=r"\S++\s*+|\s++", marks=("$p", "\\s", "(m"), share=50, suffix_first=0)
    rows = words.withColumn("back", fill_in_middle.restored_text(F.col("output"), F.col("form"), ("$p", "\\s", "(m"))).collect()
    assert {r.form for r in rows} == {"plain", "psm"} and {r.n for r in rows} == {4}
    assert all(r.back == r.text for r in rows) and len({r.output for r in rows}) > 10


def plain_tree(digests, fanout=16):
    """The root over ``digests`` and, for each, its siblings level by level."""
    nodes = [(d, [k]) for k, d in enumerate(digests)]
    siblings = [[] for _ in digests]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            parents.append((sha("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = parents
    return nodes[0][0], siblings


def plain_manifest(rows):
    def leaf(doc_id, text, lang, source, n_chars):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    groups = defaultdict(list)
    for row in rows:
        doc_id, text = row[:2]
        lowered = None if text is None else re.sub("[A-Z]", lambda m: m[0].lower(), text)
        touched = zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 5 == 0
        groups[row[3]].append((doc_id, leaf(*row), leaf(doc_id, lowered, *row[2:]) if touched else leaf(*row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[1] for x in sorted(groups[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]) for s in names}
    root, crowns = plain_tree([trees[s][0] for s in names])
    out = Counter()
    for s, crown in zip(names, crowns):
        ordered = sorted(groups[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        for (doc_id, digest, now), siblings in zip(ordered, trees[s][1]):
            path, fold = siblings + crown, now
            for before, after in path:
                fold = sha(before + fold + after)
            out[doc_id, digest, trees[s][0], root, sha("".join(a + b for a, b in path)), fold, fold == root] += 1
    return out


@pytest.mark.parametrize("sources", [1, 40])
def test_manifest_equals_plain_trees(spark, tmp_path, sources):
    rows = corpus() + [(2000 + k, f"Text {k}", None, f"é{k % sources}" if k % 3 else "hot", k) for k in range(700)] + [(5000, "alone", "en", "lone", 5)]
    got = merkle.manifest_documents(spark, write(spark, tmp_path, rows)).collect()
    assert Counter(map(tuple, got)) == plain_manifest(rows)
    assert {r.verified for r in got} == {True, False}


def test_a_single_document_is_its_own_root(spark, tmp_path):
    row = merkle.manifest_documents(spark, write(spark, tmp_path, [(3, "lower", None, None, None)])).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == sha("") and row.verified


@pytest.fixture(scope="module")
def page_model():
    return page_text.fit_page_model(sample_pages())


def test_pages_of_other_designs_are_extracted(page_model):
    extract = page_text.Extractor(page_model)
    pages = sample_pages(300, seed=2)
    assert sum(extract(page) == text for page, text in pages) >= 270


def test_viterbi_finds_the_best_labelling(page_model):
    """Against all labellings of short pages."""
    extract = page_text.Extractor(page_model)
    for page, _ in sample_pages(60, seed=5):
        blocks = list(leaf_blocks(page))[:9]
        kinds = [int(a.container == b.container) for a, b in zip(blocks, blocks[1:])]

        def score(labels):
            own = sum(extract._score(b) for b, y in zip(blocks, labels) if y) + page_model.first * labels[0]
            return own + sum(page_model.moves[k][a][b] for k, a, b in zip(kinds, labels, labels[1:]))

        best = max(([int(x) for x in f"{n:0{len(blocks)}b}"] for n in range(2 ** len(blocks))), key=score)
        assert score(extract.labels(blocks)) == pytest.approx(score(best))


def test_blocks_of_odd_markup():
    page = (
        "<!doctype html><title>no</title><!-- <p>no</p> --><script>var a = '<p>no</p>'</script><P>a&nbsp;&lt;b&gt; <b>bo</b>ld"
        "<p>2 < 3 &amp; more<br>line<div class='x>y'>in <a href=\"q>r\">link</a></div></p></section>tail <em>x</em><a href='open>last"
    )
    texts = [b.text for b in leaf_blocks(page)]
    assert texts[:3] == ["a <b> bold", "2 < 3 & more line", "in link"] and texts[3].startswith("tail x")
    assert list(leaf_blocks("")) == [] and [b.text for b in leaf_blocks("no markup")] == ["no markup"]
    assert len(list(leaf_blocks("<div>x" * 20_000 + "</section>" * 20_000))) == 20_000


def test_page_query_keeps_every_row(spark, tmp_path):
    article = "<nav><a href=/>Home</a></nav><article><h1>Caf&eacute;</h1><p>Some text here.</p></article><footer>&copy; me</footer>"
    rows = [(1, "u", article), (1, "u", article), (2, None, None), (None, "v", ""), (4, "w", "<script>x</script>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = Counter(map(tuple, page_text.extract_pages(spark, str(tmp_path)).collect()))
    text = html.unescape("Caf&eacute; Some text here.")
    assert got == Counter({(1, "u", text, len(text)): 2, (2, None, "", 0): 1, (None, "v", "", 0): 1, (4, "w", "", 0): 1})


def test_empty_tables(spark, tmp_path):
    folder = write(spark, tmp_path, [])
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for job in (fill_in_middle.transform_documents, merkle.manifest_documents, page_text.extract_pages):
        assert job(spark, folder).count() == 0
