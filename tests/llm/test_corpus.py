"""Corpus operators on small invented rows, against brute force. All texts and credentials are made up for the tests."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kpiwright.llm import decontamination, fingerprints, main_text, mixing, near_duplicates, repeats, secrets, token_counts, toxicity, warc

WORDS = "river stone cloud amber field winter lantern copper meadow harbour violin thunder".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, items string"


def prose(seed: int, n: int) -> str:
    return " ".join(f"{WORDS[(seed * 7 + i * i) % 12]}{(seed * 31 + i * 17) % 97}" for i in range(n))


LONG = prose(3, 300)
TEXTS = [None, "", " ", "One", prose(1, 40), prose(1, 40), prose(1, 40).upper(), prose(2, 60) + " é漢字 " + prose(4, 9), LONG, LONG + " end", "x" + LONG, prose(5, 4000), "a" * 900]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies, a repeated id, and columns with clashing names."""
    rows = [(i, t, None, None if i % 3 else f"s{i % 2}", None, "k", "i") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (4, TEXTS[4], None, "s0", 0, "k", "i"), (None, "no id here", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_words_match_brute_force(spark, docs, empty):
    items = [(1, prose(1, 40)[20:]), (2, "ONE"), (3, None), (4, prose(2, 60)), (4, prose(2, 60))]
    bench = spark.createDataFrame(items, "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for size in (1_000_000, 5):  # one search table, and several in turn
        for row in decontamination.mark_benchmark_words(docs, bench, table_windows=size).collect():
            found, hit, names = split(row.text), set(), set()
            for item, text in items:
                parts = split(text)
                n = min(10, len(parts))
                windows = {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else set()
                for i in range(len(found) - n + 1) if n else ():
                    if tuple(found[i : i + n]) in windows:
                        hit |= set(range(i, i + n))
                        names.add(str(item))
            assert (row.n_words, row.n_hit, row["items"]) == (len(found), len(hit), sorted(names))
    assert decontamination.mark_benchmark_words(empty, bench).count() == 0
    assert decontamination.mark_benchmark_words(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_token_counts_match_the_tokenizer(docs, empty):
    import os

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    odd = docs.select("doc_id", F.concat("text", F.lit("  \n\n x<|endoftext|> it's  　don't\x1c ")).alias("text")).union(docs.select("doc_id", "text"))
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in odd.collect())
    for common in (200_000, 3):
        assert Counter(map(tuple, token_counts.count_tokens(odd, file, common=common).collect())) == expected
    assert token_counts.count_tokens(empty, file).count() == 0


def test_repeated_passages_match_brute_force(docs, empty):
    data = [(r.text or "").encode() for r in docs.select("text").collect()]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    expected = Counter()
    for d in data:
        gone = set()
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone.update(range(i, i + 400))
        expected[bytes(b for i, b in enumerate(d) if i not in gone)] += 1
    assert Counter(bytes(r.kept) for r in repeats.remove_repeats(docs).select("kept").collect()) == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_anchors_with_many_contexts_are_told_apart_alike(docs):
    def starts(**options):
        found = set()
        for row in repeats.repeated_spans(docs, **options).collect():
            for _, first, last in map(repeats._range, row.places):
                found |= {(row.text_hash, s) for s in range(first, last + 1)}
        return found

    assert starts() == starts(group=1)


def test_near_duplicate_groups_match_brute_force(docs, empty):
    rows = docs.where("doc_id is not null").select("doc_id", "text").collect()
    sets = {}
    for r in rows:
        w = (r.text or "").lower().split()
        n = min(5, len(w))
        sets[r.doc_id] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.group_near_duplicates(docs).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_secrets_link_only_parts_that_meet(spark, docs, empty):
    key = "Ab1" + "cD2eF3gH4j" * 3 + "kLmNoPq"
    access = "AKIA" + "Z9" * 8
    texts = [f"é漢 password = hunter22 token=a {access}\n{key}", f"{access}{' x' * 400} {key}", key, None, "token: token = abcdef"]
    found = secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    spans = {r.text: [(s.kind, r.text[s.start : s.end]) for s in r.secrets + r.linked] for r in found}
    assert spans[texts[0]] == [("assign", "password = hunter22"), ("access", access), ("key", key)]
    assert spans[texts[1]] == [("access", access)]
    assert spans[texts[2]] == spans[None] == spans[texts[4]] == []
    redacted = secrets.redact(secrets.find_secrets(spark.createDataFrame([(texts[0],)], "text string"))).first().text
    assert redacted == "é漢 [secret] token=a [secret]\n[secret]"
    assert secrets.find_secrets(docs).count() == docs.count() and secrets.find_secrets(empty).count() == 0


def test_mixture_meets_targets_exactly(docs, empty):
    pieces, summary = mixing.mix(docs, block_words=16, shard_blocks=8)
    rows = summary.collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert pieces.groupBy("shard", "slot").agg(F.countDistinct("source_no", "block").alias("n")).where("n > 1").isEmpty()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs, block_words=16, shard_blocks=8)[1].collect()), key=str)
    assert mixing.mix(empty)[1].count() == 0
    assert mixing.targets([10, 1000, 10]) == [30.0, 960.0, 30.0]


def test_mixed_texts_hold_sources_by_weight(spark, empty):
    rows = [(i, "\n" + prose(i, 50 + i % 7 * 30).replace(" ", "  ", 3) + " ", None, f"s{i % 3}", 0, None, None) for i in range(90)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None, "s1", 0, None, None)], SCHEMA)
    found = corpus_pipeline.mix_sources(spark, docs, "").collect()
    got, texts, slots = Counter(), {r[0]: r[1] for r in rows}, {}
    for r in found:
        assert r.text in texts[r.doc_id] and r.text.split() == texts[r.doc_id].split()[r.first_word : r.first_word + r.taken]
        assert r.n_chars == len(r.text)
        got[r.source] += len(r.text.split())
        slots.setdefault((r.shard, r.slot), []).append((r.at, r.taken))
    sizes = Counter()
    for r in [*rows, rows[0]]:
        sizes[r[3]] += len(r[1].split())
    wanted = mixing.targets([sizes[s] for s in sorted(sizes)])
    assert all(abs(got[s] - n) <= 1 for s, n in zip(sorted(sizes), wanted, strict=True))
    for held in slots.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:], strict=False)) and held[0][0] == 0
    assert corpus_pipeline.mix_sources(spark, empty, "").count() == 0


def test_archives_give_back_every_page(spark, scratch_dir):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a.example/\r\nx", big), (2, None, big), (3, "u", big), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    found = {int(r.record_id): r for r in warc.read_warc(spark, f"{scratch_dir}/warc").collect()}
    for page, _, html in pages:
        data, r = (html or "").encode(), found[page]
        again = page in (1, 2)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", "3", None) if again else ("response", None, data))
    only = warc.read_warc(spark, f"{scratch_dir}/warc", payload=False).where("record_type = 'revisit'")
    assert only.count() == 2


def test_fingerprints_follow_the_text(docs):
    rows = docs.select("doc_id", F.col("text"), fingerprints.sketch(F.col("text")).alias("s")).collect()
    by_id = {r.doc_id: r.s for r in rows}
    assert by_id[0] == by_id[1] == [] and by_id[4] == by_id[5] != by_id[7]
    near = docs.select(fingerprints.likeness(fingerprints.sketch(F.lit(LONG)), fingerprints.sketch(F.lit(LONG + " end"))).alias("n")).first().n
    assert near > 0.9
    moved = docs.limit(1).select(fingerprints.anchors(F.lit(LONG)).alias("a"), fingerprints.anchors(F.lit("two words " + LONG)).alias("b")).first()
    assert {(x["at"] + 2, x["hash"]) for x in moved.a} <= {(x["at"], x["hash"]) for x in moved.b}


def test_likeness_sees_passages_and_their_order(spark):
    def numbered(start, n):
        return " ".join(f"w{i}" for i in range(start, start + n))

    shared, text = numbered(0, 200), numbered(0, 2000)
    pairs = [
        (f"{numbered(10**5, 15000)} {shared} {numbered(2 * 10**5, 5000)}", f"{numbered(3 * 10**5, 4000)} {shared} {numbered(4 * 10**5, 16000)}"),
        (text, f"{numbered(1000, 1000)} {numbered(0, 1000)}"),
        (text, f"{numbered(0, 1000)} some new words {numbered(1000, 1000)}"),
        (text, text),
        (numbered(0, 20), numbered(50, 20)),
        ("", None),
    ]
    a, b = (fingerprints.sketch(F.col(c)) for c in "ab")
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select("i", a.alias("a"), b.alias("b"))
    found = [r.n for r in rows.select("i", fingerprints.likeness(F.col("a"), F.col("b")).alias("n")).orderBy("i").collect()]
    assert 0.002 < found[0] < 0.01
    assert 0.35 < found[1] < 0.65 and found[2] > 0.95
    assert found[3:] == [1.0, 0.0, 1.0]


def test_texts_of_a_few_words_have_anchors(spark):
    for n in (3, 4, 5, 6):
        rows = spark.createDataFrame([(prose(seed, n),) for seed in range(40)], "text string").select(fingerprints.sketch(F.col("text")).alias("s")).collect()
        assert all(r.s for r in rows) and len({str(r.s) for r in rows}) == 40


def test_next_row_crosses_ranges(spark):
    rows = spark.createDataFrame([(i * i, f"t{i}") for i in range(50)], "id long, text string")
    placed, _ = fingerprints.with_next(rows, "id", "text", range_rows=7)
    found = {r.text: r.next for r in placed.where("guest = 0").collect()}
    assert found == {f"t{i}": f"t{(i - 1) % 50}" for i in range(50)}


def test_main_text_of_new_pages():
    model = main_text.train()
    page = (
        "<html><head><title>t</title></head><body><ul class=menu><li><a href=1>One</a></ul><article><h1>A &amp; B</h1><p>First  line<br>goes <b>on</b>."
        "<p>Second.</article><div class=comments><p>A long comment by a reader who liked the article very much.</p></div><footer>Imprint</footer>"
    )
    assert main_text.extract(page, model) == "A & B\nFirst line goes on.\nSecond."
    assert main_text.extract(None, model) == main_text.extract("", model) == main_text.extract("<p", model) == ""


def test_scripts_end_at_their_own_end_tag_only():
    model = main_text.train()
    scripts = [
        "for(i=0;i<n;i++)f(i)",
        "a=b<c;d='it",
        'var t="</p>";if(x<y)z="</scripty>"',
        "<!-- document.write('<script src=a></script>') //-->",
        "<!-- hidden from old browsers",
    ]
    for script in scripts:
        page = f"<body><article><p>First part of the text.</p><script>{script}</SCRIPT ><p>Second part of the text.</p></article></body>"
        assert main_text.extract(page, model) == "First part of the text.\nSecond part of the text."


def test_formulas_stay_and_open_options_cost_nothing():
    model = main_text.train()
    formula = "<math class=tex display=inline><mrow><mi>E</mi> <mo>=</mo> <mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow></math>"
    for options in ("<datalist id=d><option value=a><option value=b></datalist>", "<select><option>One<option>Two</select>", "<option value=a><option value=b>"):
        page = f"<body><article><p>Energy is {formula} at rest.</p>{options}<p>The second part of the text.</p></article></body>"
        assert main_text.extract(page, model) == "Energy is E = mc2 at rest.\nThe second part of the text."


def test_toxicity_learns_words_from_labels(spark, empty):
    rows = [(prose(i, 30) + (" zorgling grumpf zorglings" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("", None)], "text string, toxic int"))
    new = spark.createDataFrame([(prose(777, 50) + " zorglinge grumpf",), (prose(778, 50),), ("",), (None,)], "text string")
    scores = [r.score for r in toxicity.score_toxicity(new, model).collect()]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.2
    none = toxicity.fit_toxicity(empty.select("text", F.lit(1).alias("toxic")))
    assert toxicity.score_toxicity(new, none).count() == 4
