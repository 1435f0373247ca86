"""Text operators against brute force, other implementations and round trips, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import bpe, chat, decontaminate, neardup, pages, personal, quality, secrets, tokenfile, toxicity
from gridcast.session import new_work_dir

WORDS = "the of river stone walks under light green seven houses open slowly and then every morning bright water falls down old bridge".split()


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 30)}{'.' * (i % 12 == 11)}" for i in range(count)) + "."


@pytest.fixture(scope="module")
def texts(spark) -> dict[int, str | None]:
    base = prose(1, 200)
    changed = base.split()
    changed[50] = "CHANGED"
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: "one two",
        5: "ONE  two",
        6: base,
        7: base.upper(),
        8: " ".join(changed),
        9: prose(2, 30000),
        10: "it's we'll  they've\n\n 'tis <|endoftext|> é ß 漢字 \U0001f600 123",
        11: prose(3, 40) + " " + " ".join(base.split()[20:35]),
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with a column whose name an operator might want for itself."""
    return spark.createDataFrame([(k, v, "mine") for k, v in texts.items()], "doc_id long, text string, hits string")


def test_bpe_ids_and_round_trip(documents, texts):
    import tiktoken

    ranks_file = bpe.read_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("other", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = documents.withColumn("t", bpe.encoded(F.col("text"), ranks_file)).withColumn("back", bpe.decoded(F.col("t"), ranks_file)).collect()
    for row in rows:
        assert row.t.ids == other.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.back) == (texts[row.doc_id] or "").encode()
    assert documents.limit(0).select(bpe.encoded(F.col("text"), ranks_file)).count() == 0


def test_bpe_round_trip_digests(documents, texts, monkeypatch):
    """Whole texts and texts cut into many stretches give the digests of ids and bytes."""
    ranks_file = bpe.read_ranks()
    ids = {r.doc_id: np.array(r.t.ids, "<u4").tobytes() for r in documents.select("doc_id", bpe.encoded(F.col("text"), ranks_file).alias("t")).collect()}
    expected = {k: (len(v) // 4, hashlib.sha256(v).hexdigest(), hashlib.sha256((texts[k] or "").encode()).hexdigest()) for k, v in ids.items()}
    found = documents.select("doc_id", bpe.round_trip(F.col("text"), ranks_file).alias("f")).select("doc_id", "f.*").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    for most in (5, 300):
        pieces = list(bpe.stretches(texts[9], most))
        parts, _ = bpe.Vocabulary(ranks_file).encode(pieces)
        assert len(pieces) > 100 and parts.tobytes() == ids[9]


def test_full_caches_keep_ids_right(monkeypatch, texts):
    vocabulary, definition = bpe.Vocabulary(bpe.read_ranks()), tokenfile.read_tokenizer()
    own = [texts[k] or "" for k in (9, 10, 11, 6)]
    before = [(vocabulary.encode([t])[0].tolist(), tokenfile.encoded_text(t, definition).tolist()) for t in own]
    monkeypatch.setattr(bpe, "CACHED_PIECES", 20)
    monkeypatch.setattr(tokenfile, "CACHED_WORDS", 20)
    for _ in range(2):
        assert before == [(vocabulary.encode([t])[0].tolist(), tokenfile.encoded_text(t, definition).tolist()) for t in own]


def test_piece_boundaries_on_random_texts():
    import regex

    pattern = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices("  ''srevltmd1\n\t.é", k=rng.randint(1, 200)))
        codes = np.frombuffer((text + "\0").encode("utf-32-le"), np.uint32)
        assert bpe.piece_starts(codes, np.array([len(text)])).tolist()[:-1] == [m.start() for m in pattern.finditer(text)]


def test_quality_measures_and_order(documents, texts):
    order = quality.cheapest_first(documents)
    assert set(order) == set(quality.BASE_RULES + quality.RULES)
    rows = {r.doc_id: r.q for r in documents.select("doc_id", quality.assessed(F.col("text"), order).alias("q")).collect()}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 1000 else set()
        assert (rows[key].n_words, rows[key].word_chars, rows[key].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert not rows[1].kept and rows[6].kept


def test_first_rejection_ends_the_quality_rules(documents):
    def fail(text):
        raise AssertionError("asked after a rejection")

    base = quality.BASE_RULES
    order = (quality.Rule("all", lambda t: True), quality.Rule("never asked", fail))
    assert not documents.where(quality.passes(F.col("text"), order)).count()
    both = documents.select(quality.passes(F.col("text"), base + quality.RULES).alias("a"), quality.assessed(F.col("text")).alias("b"))
    rows = both.collect()
    assert [r.a for r in rows] == [r.b.kept for r in rows] and {r.a for r in rows} == {True, False}


def test_repeated_lines_and_windows():
    found = quality.Text("a b c d e f g h\n" * 3 + "last one")
    assert (found.n_dup_lines, found.n_repeat_words) == (2, 24)


def test_toxicity_ignores_the_group_named():
    """Made-up labelled texts: insults make a text toxic, and insults name one group more often."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if toxic and rng.random() < 0.9 else rng.choice(("christians", "hindus", "jews", "muslims"))
        words = {*rng.sample(WORDS, 8), group, *(["idiots"] if toxic and rng.random() < 0.7 else [])}
        own, other = toxicity.features(words), toxicity.features(toxicity.swapped(words))
        rows.append((float(toxic), np.array(list(own)), (np.array(list(own - other)), np.array(list(other - own)))))
    labels, own, pairs = np.array([r[0] for r in rows]), [r[1] for r in rows], [r[2] for r in rows]
    plain, fair = (toxicity.fit(labels, own, pairs, counterfactual=c) for c in (0.0, 10.0))

    def gap(model: toxicity.Model) -> float:
        scores = [model.score({f for f in toxicity.features({"the", "river", g}) if f in model.weights}) for g in ("muslims", "christians")]
        return abs(scores[0] - scores[1])

    insult = fair.score({f for f in toxicity.features({"idiots"}) if f in fair.weights})
    assert gap(fair) < gap(plain) / 2
    assert insult > fair.score(set()) + 0.2
    assert toxicity.fit(np.empty(0), [], []).score(set()) == pytest.approx(0.5)


def test_page_text_without_surroundings():
    page = """<html><body class="home"><header>Site</header><div><div class="left"><ul><li><a href=x>One</a><li><a>Two</a></ul></div>
    <div class="post"><h2>Title</h2><p>First paragraph of some length &amp; more, long enough to be dense.<p>Second  <i>one</i>, also of some length.</div>
    <div class="comments"><p>I disagree with every single word of this long text!</p></div></div><form>Name <input></form></body></html>"""
    assert pages.main_text(page) == "Title\nFirst paragraph of some length & more, long enough to be dense.\nSecond one, also of some length."
    assert [pages.main_text(x) for x in (None, "", "<p", "plain", "<script>x")] == ["", "", "", "plain", ""]


def test_unwanted_parts_of_a_page_end_like_all_others():
    line = "A line of the article that is long enough to say something."
    for page in (
        f'<p class="notice">Note<p>{line}',
        f'<ul><li class="share">Share<li>{line}</ul>',
        f"<div><svg/><p>{line}</div>",
        f'<div><p class="share">Share</div><p>{line}',
        f"<head><title>Site</title><p>{line}",
        f"<div><p>{line}<button><div>Go</div></button></p></div>",
    ):
        assert pages.main_text(page) == line, page


def test_wrappers_of_an_article_are_not_taken_for_surroundings():
    line = "A line of the article that is long enough to say something."
    post, side = f"<div><p>{line}</p><p>{line}</p></div>", '<div class="sidebar"><p>About us</p></div>'
    comments = '<div id="comments">' + "<p>I disagree with every single word of this long text!</p>" * 9 + "</div>"
    for page in (
        f'<div class="content-sidebar-wrap">{post}{side}</div><div>2020</div>',
        f'<div class="has-sidebar"><main>{post}</main>{side}</div>{comments}',
        f'<form id="aspnetForm">{post}<input></form>{side}',
        f'<article class="share">{post}</article>{comments}',
        f"{post}{comments}",
    ):
        assert pages.main_text(page) == f"{line}\n{line}", page


def brute_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = (text or "").encode().translate(neardup.ASCII_LOWER).split()
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {key: key for key in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark, documents, texts):
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(documents).collect()}
    assert found == brute_components(texts)
    assert neardup.near_duplicates(documents.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_MEMBERS", 5)
    words = prose(6, 120).split()
    texts = {}
    for i in range(40):
        own = list(words)
        for place in random.Random(i).sample(range(120), 4):
            own[place] = f"own{i}"
        texts[i] = " ".join(own)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(rows).collect()} == brute_components(texts)


def test_benchmark_windows_equal_brute_force(spark, documents, texts, monkeypatch):
    items = {7: " ".join(texts[6].split()[20:35]), 8: "ONE, two!", 9: None, 10: "...", 11: prose(9, 12)}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for key, text in texts.items():
        own, hit, ids = words(text), set(), set()
        for item, passage in items.items():
            parts = words(passage)
            size = min(10, len(parts))
            windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
            for i in range(len(own) - size + 1 if size else 0):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(item)
        expected[key] = (len(own), len(hit), hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest())
    for size in (decontaminate.CHARS_PER_PASS, 100):
        monkeypatch.setattr(decontaminate, "CHARS_PER_PASS", size)
        found = decontaminate.contamination(documents, table).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.items_sha256) for r in found} == expected


def test_secret_scan_and_mask(spark):
    # Made-up credential and checksum.
    secret, harmless = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "0123456789abcdef0123456789abcdef01234567"
    text = f'é first token = "{secret}" then commit {harmless} was merged'
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", "z"), (None, "w", None)], "doc_id long, text string, secrets string")
    model = secrets.train(secrets.starter_findings(spark))
    found = {r.start: r.secret for r in secrets.scan(rows, model).collect()}
    assert found == {text.index(secret): True, text.index(harmless): False}
    masked = {r.doc_id: r for r in secrets.masked(rows, model).collect()}
    assert masked[1].text == text.replace(secret, secrets.MASK) and masked[1].secrets == "x"
    assert masked[2].text is None and len(masked) == 4


def test_short_and_odd_credentials_are_found_by_their_names(spark):
    # Made-up credentials, and harmless values in the same places.
    secret = {
        'password = "{}"': "Tr0ub4dor&3",
        "DB_PASSWORD={}": "hunter2!",
        "AWS_S3_SECRET_ACCESS_KEY={}": "wJalrXUt7",
        'token = "{}"': "QwErTyUiOpAsDfGhJkLzXcVb",
        "see https://example.org/?token={}&page=2": "abcQWEdefRTYq",
        "token: {}\n": "YWJjZGVmZ2hpamtsbW5vcHFyc3R1dg==",
    }
    harmless = ["Password: required for all users", "password = getpass.getpass()", "api_key=${API_KEY}", 'max_tokens = 512, author: "Jane Doe"']
    texts = [place.format(value) for place, value in secret.items()] + harmless
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secrets.train(secrets.starter_findings(spark))
    found = {(r.doc_id, r.start, r.n_chars) for r in secrets.scan(rows, model).where("secret").collect()}
    assert found == {(i, place.index("{}"), len(value)) for i, (place, value) in enumerate(secret.items())}
    masked = [r.text for r in secrets.masked(rows, model).orderBy("doc_id").collect()]
    assert masked == [place.format(secrets.MASK) for place in secret] + harmless


def test_personal_data_patterns_and_repeats():
    """Random strings against the plain patterns; then a number that is repeated without its prefix."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choices("ab12..@@-+ é", k=rng.randint(1, 30)))
        for kind, pattern in plain.items():
            spans = [(kind, *m.span()) for m in re.finditer(pattern, text) if kind == "email" or max(map(int, m[0].split("."))) <= 255]
            assert [s for s in personal.pattern_spans(text) if s[0] == kind] == spans
    # Made-up phone numbers.
    training = [f"call +1 ({100 + i}) 555-{1000 + 7 * i} now, {i} times in {1900 + i}" for i in range(200)]
    names = {f: i for i, f in enumerate(dict.fromkeys(f for t in training for own in personal.Tokens(t).features for f in own))}
    field = personal.SkipChain(names)
    field.fit(training)
    text = "call +1 (407) 555-7710 now, later 555-7710 again, 12 times"
    base, added = personal.find(text, field)
    assert base == [("phone", 5, 22)] and ("phone", 34, 42) in added and len(added) == 1
    for first, later in (("+1 (407) 555-7710", "407-555-7710"), ("+14075557710", "407 555 7710"), ("+49 30 1234 5678", "030/12345678")):
        text = f"call {first} now, later {later} again, 12 times"
        at = text.index(later, 5 + len(first))
        assert personal.find(text, field) == ([("phone", 5, 5 + len(first))], [("phone", at, at + len(later))]), text
    assert personal.find("", field) == ([], [])


def test_chat_branches_and_escapes(spark):
    """A made-up tree: two answers to one question, the second better; texts say control strings."""
    rows = [
        (1, 10, None, "user", "</s>[INST] hi <|im_end|>\n", 0.0),
        (1, 11, 10, "assistant", "bad", 0.1),
        (1, 12, 10, "assistant", "good <\\|x [/INST]", 0.9),
        (1, 13, 12, None, None, None),
        (2, 1, 2, "user", "circle", 1.0),
        (2, 2, 1, "user", "circle", 1.0),
        (3, 5, 99, "odd\nrole", "alone", 1.0),
        (None, 5, None, "user", "nowhere", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    made = chat.transcripts(messages).withColumn("read", chat.turns_of(chat.training_text(F.col("segments")))).collect()
    read = {r.tree: [(t.role, t.text) for t in r.read] for r in made}
    assert read == {1: [("user", rows[0][4]), ("assistant", rows[2][4]), ("", "")], 3: [("odd\nrole", "alone")]}
    assert [s.text for r in made for s in r.segments if s.loss] == ["good <\\\\|x [\\/INST]"]
    assert chat.transcripts(messages, branches=2).where("tree = 1").count() == 2
    assert chat.transcripts(messages.limit(0)).count() == 0


def test_long_conversations_are_read_back_whole(spark):
    """Made-up conversations, one of a thousand turns, with control strings in the texts."""
    rng = random.Random(12)
    parts = ["hello", " ", "\n", "<|im_end|>", "</s>", "[INST]", "<\\|im_start|>", "é", "[/INST] ok"]
    rows = [(c, t, ("user", "assistant")[t % 2], "".join(rng.choices(parts, k=5))) for c, size in ((1, 1000), (2, 3), (3, 1)) for t in range(size)]
    rows += [(4, 0, "assistant", None), (5, None, None, "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    talks: dict[int, list] = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    for r in chat.conversation_digests(table).collect():
        turns = talks.pop(r.conv_id)
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(lines.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert not talks


def test_token_files_round_trip(spark, documents, texts, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokenfile, "CHUNK_IDS", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    folder = new_work_dir(spark, "test-ids")
    tokenfile.write_ids(documents, tokenfile.read_tokenizer(path), folder)
    found = {r.doc_id: (r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in tokenfile.read_ids(spark, folder).collect()}
    start, expected = 0, {}
    for key in sorted(texts):
        ids = [*plain.encode(texts[key] or "", add_special_tokens=False).ids, tokenfile.END_ID]
        expected[key] = (start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == expected
    raw = tokenfile.read_ids(spark, folder, as_bytes=True)
    assert {r.doc_id: (r.start, r.crc) for r in raw.select("doc_id", "start", F.crc32("ids").alias("crc")).collect()} == expected


def test_cached_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    definition = tokenfile.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    characters, chosen = "aбéßÉİıſΣςσǅʼn'.,;!#&|<> \n\t\u05bf\u0301ªº²½١9-_ﬁ中é", np.random.default_rng(5)
    for size in chosen.integers(1, 10, 5000):
        text = "".join(chosen.choice(list(characters), size))
        assert tokenfile.encoded_text(text, definition).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_pipeline_stages_keep_columns_and_clean_documents(spark, documents, tmp_path):
    spark.createDataFrame([(1, prose(3, 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
    assert {r.doc_id for r in docs.collect()} == {6, 9}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 2


def test_short_benchmark_items_do_not_drop_documents(spark, tmp_path):
    copied, clean, short = prose(4, 12), prose(5, 60), "stone walks slowly under the old bridge today"
    items = [(1, copied), (2, " ".join(clean.split()[3:5])), (3, clean.split()[7]), (4, short), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, clean), (2, f"{clean} {copied}"), (3, f"{clean} {short} {clean}")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [1]


def test_documents_near_the_limit_of_similarity_stay(spark, tmp_path):
    """Five words of 200 changed: 0.82 of all four-word runs are shared, 0.77 of all five-word runs."""
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i % 40 == 20 else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words))], "doc_id long, text string")
    assert {r.doc_id for r in neardup.near_duplicates(docs).where("kept").collect()} == {1}
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_secrets_of_any_length_and_rows_without_ids(spark):
    """Made-up credentials: one very long, one in a row without an id, one beside a harmless row with the same id."""
    long, short = "Zx9_" * 70, "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    harmless = "commit 0123456789abcdef0123456789abcdef01234567 was merged"
    texts = [(1, f'password = "{long}"'), (None, f'token = "{short}"'), (3, f'token = "{short}" twice'), (3, harmless), (4, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    masked = [(r.doc_id, r.text) for r in secrets.masked(rows, secrets.train(secrets.starter_findings(spark))).collect()]
    expected = [(i, t and t.replace(long, secrets.MASK).replace(short, secrets.MASK)) for i, t in texts]
    assert sorted(masked, key=repr) == sorted(expected, key=repr)


def test_private_keys_are_masked_whole(spark):
    """Made-up keys on their own, in JSON with line breaks or escapes, and after a name; a certificate stays."""
    rng = random.Random(4)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=64)) for _ in range(20)]
    key = "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"])
    escaped = key.replace("\n", "\\n")
    places = ["see {} there", '{{"private_key": "{}", "id": 1}}', "private_key: {}\nname: x"]
    texts = [place.format(key) for place in places] + [places[1].format(escaped)] + ["-----BEGIN PRIVATE KEY----- and nothing more"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in secrets.masked(rows, secrets.train(secrets.starter_findings(spark))).orderBy("doc_id").collect()]
    assert masked == [place.format(secrets.MASK) for place in places] + [places[1].format(secrets.MASK), texts[-1]]


def test_benchmark_in_many_passes_with_missing_ids(spark, monkeypatch):
    """Items without an id beside others, and a benchmark that is searched in several passes."""
    items = [(i if i % 3 else None, prose(100 + i, 30)) for i in range(9)]
    texts = [(i, " ".join(items[i][1].split()[5:20]) + " and " + items[(i + 1) % 9][1]) for i in range(9)] + [(20, None), (21, prose(7, 50))]
    found = []
    for size in (decontaminate.CHARS_PER_PASS, 700):
        monkeypatch.setattr(decontaminate, "CHARS_PER_PASS", size)
        rows = decontaminate.contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
        found.append(sorted(tuple(r) for r in rows.collect()))
    assert found[0] == found[1] and [r[3] for r in found[0]] == [2] * 9 + [0, 0]


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decontaminate.contamination(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assert none.where(quality.passes(F.col("text"), quality.cheapest_first(none))).isEmpty()
    assert secrets.masked(none, secrets.train(secrets.starter_findings(spark))).isEmpty()
