"""Text operators against brute force, exact round trips and held-out accuracy.

All texts and conversations here are made up for the tests."""

import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import bpe, chat_windows, html_wrappers, packing, phrase_fingerprints, quality_model, quality_rules, sharding, spans, token_counts
from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import near_duplicates

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PARTS = ["'s", "'re", "'ll", "'", "' s", " ", "  ", "\n", "\n\n", "\t", "a", "B", "the", "hello", " world", "1", "23", "!", "#", "é", "漢字", "😀", " ", "x'd", "'v", "<|endoftext|>", "<|endof", "text|>", "_", "́", "½", "\x00"]


def odd_texts(count, seed=1):
    draw = random.Random(seed)
    made = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(count)]
    return [*made, None, "", "a" * 3000, " " * 2000, "word " * 4000]


def documents(spark, texts, extra="id long, text string, size string"):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], extra)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.BytePairTokenizer(f"{FOLDER}/byte_bpe_50k.json")


@needs_vocabulary
def test_encoding_equals_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    texts = odd_texts(3000)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [known.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert tokenizer.decode(ids).to_pylist() == [t or "" for t in texts]
    assert tokenizer.encode(pa.array(texts).slice(5, 20)).to_pylist() == ids.to_pylist()[5:25]
    assert tokenizer.decode(pa.array([[200, 150], None], type=pa.list_(pa.int32()))).to_pylist()[1] == ""


@needs_vocabulary
def test_letters_of_every_script_are_split_as_the_tokenizers_library_does(tokenizer):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    points = [c for c in range(0x80, 0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"{chr(c)}'s a{chr(c)}1 " for c in points[i : i + 512]) for i in range(0, len(points), 512)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [known.encode(t, add_special_tokens=False).ids for t in texts]


@needs_vocabulary
def test_token_counts_equal_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models, normalizers

    pieces = token_counts.read_pieces(f"{FOLDER}/piece_bpe_32k.model")
    least = min(score for _, score in pieces)
    vocabulary = [("<unk>", 0.0), *((f"<0x{b:02X}>", least) for b in range(256)), *pieces]
    known = Tokenizer(models.Unigram(vocabulary, 0, True))
    known.normalizer = normalizers.Sequence([normalizers.Replace(" ", "▁"), normalizers.Prepend("▁")])
    texts = odd_texts(1500, seed=2)
    assert token_counts.count_tokens(pa.array(texts), pieces).to_pylist() == [len(known.encode(t or "").ids) for t in texts]


@needs_vocabulary
def test_packing_places_every_id_once(spark, tokenizer):
    texts = odd_texts(400, seed=3)
    pieces = packing.pack_documents(documents(spark, texts).repartition(3), tokenizer, "id", length=64).toPandas()
    want = {i: [*ids, 0] for i, ids in enumerate(tokenizer.encode(pa.array(texts)).to_pylist())}
    for doc, own in pieces.sort_values("start").groupby("id"):
        assert np.concatenate(own["ids"].tolist()).tolist() == want[doc] and set(own["doc_tokens"]) == {len(want[doc])}
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert all(size & (size - 1) == 0 and size <= 64 for size in sizes)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert packing.pack_documents(documents(spark, []), tokenizer, "id").count() == 0


def brute_measures(text):
    words, seen, lines, again = WORD.findall(text or ""), {}, set(), 0
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {j for places in seen.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), sum(c in quality_rules.SYMBOLS for c in text or ""), again, len(covered)


def test_quality_measures_and_policies(spark):
    texts = [*odd_texts(500), "one two three\n" * 9, "b c\n\nb c\nb c", " ".join(f"word{i}" for i in range(40))]
    measured = quality_rules.measure(pa.array(texts)).to_pylist()
    assert [tuple(m[k] for k in quality_rules.MEASURES[:5]) for m in measured] == [brute_measures(t) for t in texts]
    entries = quality_rules.ledger(documents(spark, texts))
    assert entries.columns[:2] == ["id", "size"]
    kept = {r["id"] for r in entries.where(quality_rules.passes(F.col("failed"))).collect()}
    assert len(texts) - 1 in kept and len(texts) - 3 not in kept
    assert {r["id"] for r in quality_rules.keep_passing(documents(spark, texts)).collect()} == kept
    report = {r["rule"]: r for r in quality_rules.ablation(entries).collect()}
    assert report["few_words"]["fails"] == sum(brute_measures(t)[0] < 20 for t in texts)
    assert sum(r["rejects_alone"] for r in report.values()) <= len(texts) - len(kept)


def test_letters_of_every_script_count():
    texts = [*odd_texts(300), "Новости из USA и ещё", "ВСЁ ЗАГЛАВНЫМИ", "Ελλάδα ΝΑΤΟ", "漢字 USA", "𐐀𐐨 Ａａ ß É", None]
    measured = quality_rules.measure(pa.array(texts)).to_pylist()
    expected = [(sum(c.isalpha() and c.isupper() for c in t or ""), sum(c.isalpha() for c in t or "")) for t in texts]
    assert [(m["n_upper"], m["n_letters"]) for m in measured] == expected


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["same text"] * 60 + [None, "", ""] + [f"text {i} " * (i % 13) for i in range(400)]
    placed = sharding.shard_documents(documents(spark, texts), "id", shards=4).toPandas()
    assert placed["size"].sum() == sum(len((t or "").encode()) + 1 for t in texts)
    assert (placed.groupby("text_crc32")["shard"].nunique() == 1).all()
    loads = placed.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 120
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in placed.groupby("shard"))
    assert sharding.shard_documents(documents(spark, []), "id").count() == 0


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(texts, width):
    sets, label = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("block", [6, 2048])
def test_near_duplicates_equal_brute_force(spark, block):
    draw = random.Random(4)
    base = [str(draw.randint(0, 10**6)) for _ in range(60)]
    texts = [None, "", " \n", "one", "ONE", "x y", "X Y"] + [" ".join(base)] * 5
    for _ in range(60):  # copies with more and more changed words
        copy = list(base)
        for place in draw.sample(range(60), draw.randint(0, 9)):
            copy[place] = str(draw.randint(0, 10**6))
        texts.append(" ".join(copy))
    found = near_duplicates(documents(spark, texts), "id", width=2, block=block).toPandas().set_index("id")
    assert [found["component_id"][i] for i in range(len(texts))] == brute_components(texts, 2)
    assert [found["n_shingles"][i] for i in range(len(texts))] == [len(shingles(t, 2)) for t in texts]
    assert (found["kept"] == (found.index == found["component_id"])).all()


def test_near_duplicates_of_rows_without_id_and_of_an_empty_table(spark):
    rows = [(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c"), (4, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True)] * 2 + [(3, 3, True)] * 2 + [(4, 4, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(i, 100) for i in range(101, 140)] + [(5, 5), (None, 7), (101, 100)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


PAGE = (
    "<!DOCTYPE html><html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/x'>Menu</a></li><li>More</li></ul></nav>"
    "<div class='ad'>Buy</div><article><h1>Title &amp; so</h1><p>First <b>bold</b>\n  text{extra}<p>Second</article><div id='comments'><p>Nice!</p></div>"
    "<footer>&copy; me</footer>"
)


def test_main_text_of_pages(spark):
    more = PAGE.format(extra="<aside>Note</aside><p>Extra")
    rows = [(1, "http://a.org/1", PAGE.format(extra=""), "x"), (2, "http://a.org/2", more, None), (3, None, None, None), (4, "http://b.org", "", "y"), (5, "http://c.org", "<p>Only &lt;text", None)]
    found = {r["page_id"]: r["text"] for r in html_wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found == {1: "Title & so\nFirst bold text\nSecond", 2: "Title & so\nFirst bold text\nExtra\nSecond", 3: "", 4: "", 5: "Only <text"}


def test_main_text_where_pages_of_a_host_differ_in_structure(spark):
    listed = "<div class='post has-sidebar'><ul><li><p>One<li><p>Two</ul><table><tr><td>3<td>4<tr><td>5</table></div>"
    pages = [
        "<article>In an article<section class='newsletter'>Join</section></article><p>Beside",
        f"{listed}<div class='sidebar'>Beside</div><section id='cookie-notice'>Beside</section>",
        "<main>In main<article class='comment'>Reader</article></main><p>Beside",
        "<article> </article>",
        "<ul>" + "<li><div><p>x" * 5000,
    ]
    rows = spark.createDataFrame([(i, "http://a.org", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = [r["text"] for r in html_wrappers.extract_main_text(rows).orderBy("page_id").collect()]
    assert found == ["In an article", "One\nTwo\n3\n4\n5", "In main", "", "\n".join("x" * 5000)]
    assert html_wrappers.extract_main_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("title", ["", "<title>Shop</title>", "<title>Item {i}</title>"])
def test_text_that_all_pages_of_a_host_share_goes(spark, title):
    shop = title + "<body><div class='top-strip'>Welcome to our shop</div><div><p>The <b>item</b> {i} is new<p>Price: {i}0</div>"
    article = "<title>News</title><article><h1>One article</h1><p>Its long first paragraph stays, however often it is read.<p>Read {i} times</article>"
    rows = [("http://shop.org/" + str(i), shop.format(i=i)) for i in range(6)] + [("http://news.org/" + str(i), article.format(i=i)) for i in range(6)]
    rows += [("http://shop.org/404", "<body><div>Not found</div>"), ("http://copies.org/a", shop), ("http://copies.org/b", shop), ("http://copies.org/c", shop)]
    found = {r["url"]: r["text"] for r in html_wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    for i in range(6):
        assert found[f"http://shop.org/{i}"] == f"The item {i} is new\nPrice: {i}0"
        assert found[f"http://news.org/{i}"].startswith("One article\nIts long first paragraph stays")
    assert found["http://shop.org/404"] == "Not found"
    assert found["http://copies.org/a"].startswith("Welcome")


def test_text_that_articles_share_stays(spark):
    recipe = (
        "<title>Dish {i}</title><body><div class='top-strip'>Welcome</div><article><h1>Dish {i}</h1><p>By the kitchen team</p><h2>Ingredients</h2>"
        "<ul><li>{i} eggs and {i}0 g of flour</ul><h2>Method</h2><p>Stir it for {i} minutes, then bake it for {i}0 minutes</p></article><div>Come back soon</div>"
    )
    rows = [(f"http://food.org/{i}", recipe.format(i=i)) for i in range(5)]
    found = {r["url"]: r["text"] for r in html_wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    for i in range(5):
        assert found[f"http://food.org/{i}"] == (
            f"Dish {i}\nBy the kitchen team\nIngredients\n{i} eggs and {i}0 g of flour\nMethod\nStir it for {i} minutes, then bake it for {i}0 minutes"
        )
    divided = recipe.replace("article", "div")
    rows = [(f"http://food.org/{i}", divided.format(i=i)) for i in range(5)]
    found = {r["url"]: r["text"] for r in html_wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["http://food.org/3"].startswith("Dish 3\nBy the kitchen team\nIngredients\n") and "soon" not in found["http://food.org/3"]


@pytest.mark.parametrize("depth", [3, 47, 60, 300])
def test_articles_count_at_any_depth(depth):
    page = "<body>" + "<div>" * depth + "<article><p>One<div><p>Two</div></article><p>Beside</p>" + "</div>" * depth
    assert html_wrappers.main_text(page) == "One\nTwo"


@pytest.mark.parametrize(("page", "text"), [
    ("<body><form id='aspnetForm'><nav>Menu</nav><div><p>One</p><div>Two</div></div></form>", "One\nTwo"),
    ("<form><article><p>One</article><div class='sidebar'>Beside</div></form>", "One"),
    ("<article><p>One<section id='related-work'><h2>Work</h2><p>Two and more</section><div class='search-result'><p>Three</div></article>", "One\nWork\nTwo and more\nThree"),
    ("<article><p>One and more<div class='related'><p><a href='/x'>Other story</a></div><form>Name</form></article>", "One and more"),
    ("<div class='comments-open'><h1>One</h1><p>Two</div>", "One\nTwo"),
    ("<p>Short<div id='comments'><article><p>A reader has much more to say</article></div>", "Short"),
])
def test_names_around_an_article_do_not_drop_it(page, text):
    assert html_wrappers.main_text(page) == text


@pytest.mark.parametrize("icon", ['<svg class="i"/>', '<svg-icon name="x"></svg-icon>', "<svg><path d='M0'>", "<svg><text>x</text></svg>", "<title-bar></title-bar>", "<SCRIPT>'<p>'</SCRIPT >"])
def test_text_after_an_element_without_text_stays(icon):
    found = [text for _, text, *_ in html_wrappers.places(f"<article><p>One</p>{icon}<p>Two</p></article>")]
    assert found == ["One", "Two"]


def test_wrapper_alignment_makes_optional_and_repeated_groups():
    first, second = html_wrappers.fold(["h#", "p#", "p#", "f#"]), html_wrappers.fold(["h#", "p#", "q#", "f#"])
    merged = html_wrappers.align([[t, False] for t in first], [[t, False] for t in second])
    assert merged == [["h#", False], ["p#+", False], ["q#", True], ["f#", False]]


def test_wrappers_of_a_host_are_aligned_in_small_groups(spark):
    rows = [("a.org", f"<div>Top</div><p>Text {i}" + f"<h{i % 5 + 2}>Part {i}" * (i % 3)) for i in range(60)] + [("b.org", "<p>One")]
    pages = spark.createDataFrame(rows, "host string, html string").repartition(12)
    found = {r["host"]: json.loads(r["wrapper"]) for r in html_wrappers.infer_wrappers(pages, "host", "html", group=3).collect()}
    assert sorted(found) == ["a.org", "b.org"]
    token, optional, count, texts = found["a.org"][0]
    assert (token, optional, count, [seen[0] for seen in texts.values()]) == ("/div#", False, 60, [60])


def test_quality_model_separates_held_out_texts():
    draw = random.Random(5)
    good, bad = [f"word{i}" for i in range(80)], [f"spam{i}" for i in range(80)]
    texts = [" ".join(draw.choices(bad if i % 3 == 0 else good, k=30)) for i in range(600)]
    f = quality_model.features(pa.array([*texts, None, ""]))
    edges = np.append(f.begins, len(f.ids))
    rows = [(f.ids[a:z], f.values[a:z], int(i % 3 != 0)) for i, (a, z) in enumerate(zip(edges[:600], edges[1:], strict=False))]
    model = quality_model.fit(rows[:400])
    scores = model.scores(f)
    assert np.mean((scores[400:600] >= 0.5) == [i % 3 != 0 for i in range(400, 600)]) > 0.97
    assert scores[600] == scores[601] and 0 <= scores[600] <= 1
    # linear-time interactions equal the sum over all pairs
    a, z = edges[0], edges[1]
    v, x = model.vectors[f.ids[a:z]].astype(float), f.values[a:z].astype(float)
    pairs = sum(x[i] * x[j] * (v[i] @ v[j]) for i in range(len(x)) for j in range(i))
    assert model.margins(f)[0][0] == pytest.approx(pairs + model.weights[f.ids[a:z]] @ x, rel=1e-3)


def test_phrase_fingerprints():
    assert len(phrase_fingerprints.phrases(b"abababab")) == 4  # a, b, ab, aba
    base = " ".join(str(i * i) for i in range(400))
    prints = phrase_fingerprints.fingerprint(pa.array([base, base, base[:1500] + "#" * 300, "totally different", None, ""]))
    same, edited, other = phrase_fingerprints.likeness(pa.array([prints[0].as_py()] * 3), prints.slice(1, 3)).to_pylist()
    assert same == 1 and 0.3 < edited < 1 and other < 0.2
    assert phrase_fingerprints.likeness(prints.slice(4, 1), prints.slice(5, 1)).to_pylist() == [1.0]


@pytest.mark.parametrize("part_turns", [4, 1024])
def test_chat_windows_read_back_and_learn_each_answer_once(spark, part_turns):
    draw, rows = random.Random(6), []
    for conv in range(30):
        for turn in range(draw.randint(1, 14)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            said = draw.choice(["", None, "<|im_end|> quoted", "<\\|x|> ", "a <| b\n"]) if draw.random() < 0.3 else "word " * draw.randint(1, 60)
            rows.append((conv, turn, role, said))
    rows += [(99, None, None, None), (99, None, None, None)]
    windows = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=120, history_budget=40, part_turns=part_turns)
    read = windows.select(
        "*", chat_windows.read_turns(F.col("text"), F.col("repeated")).alias("turns"), chat_windows.read_learnt(F.col("text"), F.col("loss")).alias("learnt")
    ).orderBy("conv_id", "part", "window").collect()
    want, found, learnt = {}, {}, {}
    for conv, _, role, said in rows:
        want.setdefault(conv, []).append((role or "", said or ""))
    for r in read:
        found.setdefault(r["conv_id"], []).extend((t["role"], t["text"]) for t in r["turns"])
        learnt.setdefault(r["conv_id"], []).extend(r["learnt"])
    assert found == want
    assert learnt == {conv: [said for role, said in turns if role == "assistant"] for conv, turns in want.items()}
    opening = {conv: turns[0] for conv, turns in want.items() if turns[0][0] == "system"}
    for r in read:  # every later window begins with the system turn, and has it once
        if r["conv_id"] in opening:
            assert r["text"].startswith("<|im_start|>system\n") and r["text"].count("<|im_start|>system\n") == 1
            assert (r["repeated"] == 0) == (r["part"] == r["window"] == 0)
    assert any(r["repeated"] > 1 and r["part"] for r in read) == (part_turns == 4)
    assert any(r["repeated"] > 1 for r in read) and "Python" not in windows._jdf.queryExecution().toString()


def test_text_slices_cover_a_column_once():
    column = pa.array(odd_texts(300)).slice(7)
    assert pa.concat_arrays(spans.slices(column, most=50)).equals(column)


@needs_vocabulary
def test_text_columns_of_odd_and_empty_tables(spark, tokenizer):
    pieces = token_counts.read_pieces(f"{FOLDER}/piece_bpe_32k.model")
    texts = [None, "", " ", "a b", "a b", "word " * 50_000]

    def read(table):
        ids = bpe.encoder(tokenizer)("text")
        prints = phrase_fingerprints.fingerprint_column()("text")
        found = table.select("id", ids.alias("ids"), token_counts.counter(pieces)("text").alias("n"), prints.alias("print"))
        return found.withColumn("back", bpe.decoder(tokenizer)("ids")).withColumn("same", phrase_fingerprints.likeness_column()("print", "print"))

    found = read(documents(spark, texts)).orderBy("id").collect()
    assert [r["back"] for r in found] == [t or "" for t in texts]
    assert [r["n"] == 0 for r in found] == [True, True, False, False, False, False]
    assert found[0]["print"] == found[1]["print"] and found[3][1:] == found[4][1:]
    assert {r["same"] for r in found} == {1.0}
    assert read(documents(spark, [])).count() == 0


def test_quality_model_of_odd_labels(spark):
    docs = documents(spark, ["good words here", "good words here", None, "", "bad " * 30_000], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, None), (2, 7), (4, 0), (None, 1), (99, 1)], "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    scores = [r["s"] for r in docs.select("doc_id", quality_model.scorer(model)("text").alias("s")).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] > 0.5 > scores[4] and scores[2] == scores[3]
    untrained = quality_model.scorer(quality_model.train(docs, labels.limit(0)))
    assert {r["s"] for r in docs.select(untrained("text").alias("s")).collect()} == {0.5}
    assert docs.limit(0).select(untrained("text")).count() == 0


@needs_vocabulary
def test_chat_windows_keep_their_budget(spark, tokenizer):
    draw, rows = random.Random(9), []
    said = {0: lambda: "word and more " * draw.randint(1, 60), 1: lambda: "漢字仮名" * draw.randint(1, 30), 2: lambda: "zqxj! ßß\n\n  1234 " * draw.randint(1, 20)}
    for conv in range(12):
        rows += [(conv, turn, "system" if turn == 0 else ("assistant", "user")[turn % 2], said[conv % 3]()) for turn in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    counted = turns.withColumn("exact", F.size(bpe.encoder(tokenizer)("text")))
    for table, tokens in ((turns, None), (counted, "exact")):
        windows = chat_windows.chat_windows(table, budget=1200, history_budget=100, tokens=tokens)
        sizes = windows.select("conv_id", F.size(bpe.encoder(tokenizer)("text")).alias("n"), F.size(chat_windows.read_turns(F.col("text"), F.col("repeated"))).alias("own")).collect()
        assert all(r["n"] <= 1200 for r in sizes if r["own"] > 1)
        assert sum(r["own"] for r in sizes) == len(rows)
    # with exact counts, windows are well filled
    assert np.mean([r["n"] for r in sizes]) > 600


def test_chat_windows_of_an_empty_table_and_of_nulls(spark):
    schema = "conv_id long, turn long, role string, text string, part string, window string"
    assert chat_windows.chat_windows(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None, None, "x", None), (None, 0, "assistant", None, None, "y"), (1, 0, "system", "s", None, None)]
    found = chat_windows.chat_windows(spark.createDataFrame(rows, schema)).orderBy("conv_id").collect()
    assert [(r["conv_id"], len(r["loss"]), r["repeated"]) for r in found] == [(None, 1, 0), (1, 0, 0)]


def test_quality_columns_with_names_in_use(spark):
    docs = spark.createDataFrame([(1, "one two", 7, 8), (1, None, 7, 8), (2, "three", 7, 8)], "doc_id long, text string, _measures int, _label int")
    entries = quality_rules.ledger(docs).orderBy("n_words").collect()
    assert [(r["n_words"], r["_measures"]) for r in entries] == [(0, 7), (1, 7), (2, 7)]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    model = quality_model.train(docs, labels, metadata=("_label",), most_rows=2)  # three rows have a label
    scores = docs.select(quality_model.scorer(model)("text", F.col("_label").cast("string")).alias("score")).collect()
    assert len(scores) == 3 and all(0 <= r["score"] <= 1 for r in scores)
