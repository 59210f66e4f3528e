"""Corpus operators on small made-up documents, against plain Python versions and round trips."""

from __future__ import annotations

import base64
import gzip
import math
import re
import struct
import urllib.parse
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaarlens.llm import (
    near_duplicates,
    piece_encoding,
    pseudonyms,
    quality_classifier,
    quality_rules,
    ranked_search,
    secrets,
    source_mixing,
    token_counts,
    token_files,
)
from bazaarlens.llm.tables import new_folder, with_membership
from bazaarlens.llm.tokens import default_tokenizer_path, tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score string"


def invented_texts() -> list[str | None]:
    """Made-up prose with copies, edits, odd spaces and non-Latin letters."""
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("aeinorst"), draw.integers(1, 9))) for _ in range(300)]
    texts = [" ".join(draw.choice(words, draw.integers(1, 180))) for _ in range(60)]
    texts += texts[:6]
    texts += [t.replace(" a", " A", 1) + " end" for t in texts[:12]]
    texts += [None, "", "  \n ", "one", "One", "a b c d", "a  b\tc d", "x " * 300, "é è 日本語 🙂\n\n  indented", "lines\nlines\nlines\n", "w" * 30_000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "kept") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame([*rows, (None, "no id", "a", None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json(default_tokenizer_path())


def shingles(text: str | None) -> set:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text) for r in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates.near_duplicates(docs).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group.values())) + 1  # and the row without an id
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_quality_rules_match_plain_counts(docs, nothing):
    def plain(text):
        words, lines, again = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in lines
                lines.add(line)
        uses = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if uses[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(covered)

    judged = quality_rules.quality_rules(docs, docs.where("doc_id < 40")).collect()
    for r in judged:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)
        assert r.score == "kept" or r.doc_id is None
    assert quality_rules.quality_rules(nothing, nothing).count() == 0


@pytest.mark.parametrize("size", [1_000, 100_000, 10_000_000])
def test_rare_words_count_little_at_any_corpus_size(size):
    trusted, everything = np.array([size, 0, 0]), np.array([2 * size, 1, size])
    common, rare, shunned = quality_rules.log_ratios(trusted, everything)
    assert common > 0 > rare > -0.2 and shunned < -2
    assert not quality_rules.log_ratios(np.zeros(3), everything).any()


def test_clean_texts_outside_the_trusted_set_are_kept(spark):
    draw = np.random.default_rng(2)
    usual, junk = [f"word{i}" for i in range(300)], [f"junk{i}" for i in range(40)]
    rows = [(i, " ".join([*draw.choice(junk if i % 10 == 0 else usual, 250), *[f"own{i}x{k}" for k in range(50)]]), None, None) for i in range(1000)]
    table = spark.createDataFrame(rows, SCHEMA)
    judged = quality_rules.quality_rules(table, table.where("doc_id % 10 IN (1, 2, 3, 4, 5)")).collect()
    assert all(r.kept == (r.doc_id % 10 != 0) for r in judged)


def test_classifier_separates_held_out_texts(spark, nothing):
    draw = np.random.default_rng(1)
    good, bad = ["river", "stone", "light", "cloud", "amber"], ["zap!!", "win$$", "click", "now##", "free"]
    rows = [(i, " ".join(draw.choice((bad, good)[i % 2] + ["the", "of", "and"], 30)), None, None) for i in range(300)]
    table = spark.createDataFrame([*rows, (300, None, None, None), (301, "", None, None)], SCHEMA)
    labels = table.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = quality_classifier.fit_classifier(labels, table)
    scored = quality_classifier.score_quality(table, model).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.7) == r.doc_id % 2 for r in scored if 200 <= r.doc_id < 300)
    one_class = quality_classifier.fit_classifier(labels.where("label = 1"), table)
    assert len({r.score for r in quality_classifier.score_quality(table, one_class).collect()}) == 1
    assert quality_classifier.score_quality(nothing, model).count() == 0


def test_token_files_round_trip(spark, docs, nothing, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    path = new_folder(spark, "token-test")
    token_files.write_token_files(docs, path, tokenizer, end_id=7)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in rows] == [None, *range(len(texts) - 1)]
    start = 0
    for r in rows:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 7]
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    path = new_folder(spark, "token-test")
    token_files.write_token_files(nothing, path, tokenizer)
    assert token_files.read_token_files(spark, path).count() == 0


def test_damaged_blocks_are_noticed():
    ids = np.random.default_rng(0).integers(0, 50, 40_000).astype(np.uint32)
    coder = token_files.Coder(token_files.shared_frequencies(np.bincount(ids, minlength=60)))
    states, block_words, words = coder.encode(ids)
    assert (coder.decode(states, block_words, words, len(ids)) == ids).all()
    # A single block decodes from its checkpoint alone.
    first = int(block_words[0])
    size = token_files.LANES * token_files.STEPS
    assert (coder.decode(states[1:2], block_words[1:2], words[first : first + int(block_words[1])], size) == ids[size : 2 * size]).all()
    sums = token_files._checksums(words, block_words)
    words[first] ^= 1
    assert [a == b for a, b in zip(sums, token_files._checksums(words, block_words))].count(False) == 1


def test_section_tokens_add_up(docs, nothing, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    for rule in ("first", "last"):
        for r in token_counts.count_section_tokens(docs, tokenizer, rule=rule).collect():
            encoding = library.encode(r.text or "", add_special_tokens=False)
            assert r.n_tokens == len(encoding.ids) == r.n_outside + sum(s.n_tokens for s in r.sections)
            assert [(r.text or "")[s.start : s.end] for s in r.sections] == [x for x in (r.text or "").split("\n") if x]
    assert token_counts.count_section_tokens(nothing, tokenizer).count() == 0


def test_pieces_equal_the_library_and_decode(docs, nothing):
    path = default_tokenizer_path("piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.load_piece_model(path)
    for r in piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs, model), model).collect():
        assert r.pieces == library.encode(r.text or "")
        assert r.decoded == (r.text or "")
    assert piece_encoding.encode_pieces(nothing, model).count() == 0


def test_a_word_of_any_length_equals_the_library(spark):
    path = default_tokenizer_path("piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.load_piece_model(path)
    letters = "".join(np.random.default_rng(6).choice(list("abcdefghinorst日"), 60_000))
    rows = [(letters,), ("a" * 1000 + " b",), (f"x {letters[:5000]} y",), ("thing " * 250_000,)]
    for r in piece_encoding.encode_pieces(spark.createDataFrame(rows, "text string"), model).collect():
        assert r.pieces == library.encode(r.text)


def test_columns_of_the_caller_stay(spark, tokenizer):
    names = "counts string, score string, predicted string, held string, id_range string, n long"
    docs = spark.createDataFrame([(1, "some words", *"abcde", 1), (2, None, *"abcde", 2)], f"doc_id long, text string, {names}")
    model = quality_classifier.fit([], np.empty(0, np.int64), quality_classifier.ClassifierParams(threshold=0.4))
    for out in (
        quality_rules.quality_rules(docs, docs.where("n = 1")),
        token_counts.count_section_tokens(docs, tokenizer),
        quality_classifier.keep_good(docs, model, quality_classifier.ClassifierParams(threshold=0.4)),
        with_membership(docs, docs.where("n = 1"), "member"),
    ):
        assert out.select(docs.columns).orderBy("n").collect() == docs.orderBy("n").collect()


@pytest.mark.parametrize("most", [1 << 16, 0])
def test_membership_by_bitmap_and_by_join(spark, monkeypatch, most):
    monkeypatch.setattr("bazaarlens.llm.tables.MOST_BITMAPS", most)
    ids = [None, -200_000, -1, 0, 1, 7, 8, 32_767, 32_768, 1 << 40, 7]
    table = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    found = with_membership(table, spark.createDataFrame([(i,) for i in ids[::2]], "doc_id long"), "member").collect()
    assert len(found) == len(ids)
    assert all(r.member == (r.doc_id is not None and r.doc_id in ids[::2]) for r in found)


def test_search_equals_scoring_everything(docs, nothing):
    texts = {r.doc_id: Counter(WORD.findall("".join(c.lower() if c.isascii() else c for c in r.text or ""))) for r in docs.collect() if r.doc_id is not None}
    uses, n = Counter(w for c in texts.values() for w in c), len(texts)
    mean = sum(sum(c.values()) for c in texts.values()) / n
    wanted = defaultdict(list)
    for q in (i for i in texts if i % 9 == 0):
        for i, c in texts.items():
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            score = sum(math.log(1 + (n - uses[w] + 0.5) / (uses[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm) for w in texts[q] if w in c)
            if score > 0:
                wanted[q].append((-round(score, 6), i))
    found = defaultdict(list)
    for r in ranked_search.search(docs, F.col("doc_id") % 9 == 0, ranked_search.SearchParams(k=5, query_block=4)).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.doc_id)
    assert found == {q: [i for _, i in sorted(v)[:5]] for q, v in wanted.items()}
    assert ranked_search.search(nothing, F.lit(True)).count() == 0


# The credentials below are made up for the test.
SECRET = "password=hunter2hunter2"


@pytest.mark.parametrize(
    "wrapped",
    [
        urllib.parse.quote(SECRET, safe=""),
        "".join(f"\\u{ord(c):04x}" for c in SECRET),
        base64.b64encode(SECRET.encode()).decode(),
        base64.b64encode(gzip.compress(SECRET.encode())).decode(),
        base64.b64encode(zlib.compress(SECRET.encode())).decode(),
        urllib.parse.quote(base64.b64encode(base64.b64encode(SECRET.encode())).decode(), safe=""),
    ],
)
def test_wrapped_secrets_are_found_in_place(wrapped):
    found = secrets.find_in_text(f"é {wrapped} end")
    assert any(s["kind"] == "assign" and s["depth"] > 0 and 2 <= s["start"] < s["end"] <= 2 + len(wrapped) for s in found)


@pytest.mark.parametrize("before", ["https://example.com/", "a/", "key-", "x_y_", "path/to+"])
@pytest.mark.parametrize("after", ["", "/raw", "-end"])
def test_base64_within_a_path_is_found(before, after):
    for plain in (SECRET.encode(), gzip.compress(SECRET.encode())):
        wrapped = base64.b64encode(plain).decode().rstrip("=" if after else "")
        found = secrets.find_in_text(before + wrapped + after)
        assert any(s["kind"] == "assign" and len(before) <= s["start"] < s["end"] <= len(before + wrapped + after) for s in found)


@pytest.mark.parametrize(
    "packed",
    [
        gzip.compress(gzip.compress(SECRET.encode())),
        zlib.compress(gzip.compress(zlib.compress(SECRET.encode()))),
        gzip.compress(b"first member") + gzip.compress(SECRET.encode()),
        gzip.compress(gzip.compress(b"first member") + gzip.compress(SECRET.encode())),
        gzip.compress(b"\xff no text " + SECRET.encode()),
        gzip.compress(b"a b " * (1 << 24) + SECRET.encode()),
        gzip.compress(b"." * (secrets.CHUNK - 10) + SECRET.encode() + b" ." * 100),
    ],
    ids=["twice", "thrice", "members", "inner members", "unreadable byte", "behind 64 MB", "across chunks"],
)
def test_compressed_layers_are_unpacked_to_the_end(packed):
    wrapped = base64.b64encode(packed).decode()
    assert ("assign", 2, 2 + len(wrapped)) in {(s["kind"], s["start"], s["end"]) for s in secrets.find_in_text(f"é {wrapped} end")}


def test_unreadable_bytes_do_not_hide_a_url_fragment():
    text = "see caf%E9?%C3%A9&token%3Dabcdef12"  # made up for the test
    (found,) = secrets.find_in_text(text)
    assert text[found["start"] : found["end"]] == "token%3Dabcdef12"


def test_plain_secrets(spark, docs, nothing):
    assert [(s["kind"], s["start"], s["end"]) for s in secrets.find_in_text("Token : 'abcdef' token=ab AKIA" + "Z" * 16)] == [("assign", 0, 15), ("access", 26, 46)]
    assert all(r.secrets == [] for r in secrets.find_secrets(docs).collect())
    assert secrets.find_secrets(nothing).count() == 0


def test_pseudonyms_keep_format_and_links(spark, nothing):
    # Numbers, addresses and dates are made up for the test.
    texts = [
        "card 4111111111111111, 4111-1111-1111-1111 ip 10.20.30.40.",
        "+1 (017) 555-7713 on 1980-02-29 and 31/12/1999, jo.doe@mail.example.org",
        "again 4111111111111111 and JO.DOE@mail.example.org",
        "1234567890123456 999.1.1.1 2020-13-45 v1.2.3.4.5 clean",
        "",
        None,
    ]
    table = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    new = [r.text for r in pseudonyms.pseudonymize(table, "key").orderBy("doc_id").collect()]
    assert new[3:] == texts[3:]
    card = re.search(r"card (\d{16}), (\d{4}(?:-\d{4}){3}) ip \d+\.\d+\.\d+\.\d+\.$", new[0])
    assert card[1] == card[2].replace("-", "") != "4111111111111111" and card[1] in new[2]
    digits = [int(c) for c in reversed(card[1])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.match(r"\+1 \(\d{3}\) \d{3}-\d{4} on \d{4}-\d\d-\d\d and \d\d/\d\d/\d{4}, user-\w+@mail\.example$", new[1])
    assert new[1].split()[-1] == new[2].split()[-1]
    assert pseudonyms.pseudonymize(nothing, "key").count() == 0


def test_a_number_has_one_pseudonym_however_it_is_written(spark):
    # Invented numbers.
    groups = [["+15551234567", "+1 555 123 4567", "+1 (555) 123-4567", "555-123-4567", "1-555-123-4567"], ["+4930123456", "+49 30 123 456"], ["+353 123 456 789", "+353123456789"]]
    for group, code in zip(groups, ("1", "49", "353")):
        docs = spark.createDataFrame([(v,) for v in group], "text string")
        new = [r.text for r in pseudonymize_all(docs)]
        digits = [re.sub(r"\D", "", t) for t in new]
        assert all(n != v for n, v in zip(new, group))
        assert len({d.removeprefix(code) if len(d) == len(re.sub(r"\D", "", group[0])) else d for d in digits}) == 1
        assert all(n.startswith("+" + code) for n, v in zip(new, group) if v[0] == "+")


def pseudonymize_all(docs):
    return pseudonyms.pseudonymize(docs, "key").collect()


def test_common_phone_formats_get_pseudonyms(spark):
    # The numbers are made up for the test.
    numbers = ["+33 6 12 34 56 78", "+61 4 1234 5678", "1-555-123-4567", "555.123.4567", "1.555.123.4567"]
    table = spark.createDataFrame([(i, f"call {n}.", None, None) for i, n in enumerate(numbers)], SCHEMA)
    for old, r in zip(numbers, pseudonyms.pseudonymize(table, "key").orderBy("doc_id").collect()):
        new = r.text[5:-1]
        assert new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
        assert old[0] not in "+1" or re.match(r"\+?\d+", new)[0] == re.match(r"\+?\d+", old)[0]


def test_feistel_step_is_a_permutation(spark):
    a, b = F.lit(7).cast("long"), F.lit(11).cast("long")
    pairs = spark.range(77).select(pseudonyms.permuted(F.floor(F.col("id") / 11), F.col("id") % 11, a, b, "key", "test").alias("p"))
    assert pairs.distinct().count() == 77


def test_mix_meets_targets(spark, docs, nothing):
    draw = np.random.default_rng(3)
    rows = [(i, [None, "a", "b", "c", "d"][min(i % 9, 4)], int(draw.integers(0, 40)), [None, 0.5, 2.0, -1.0][i % 4]) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    params = source_mixing.MixParams(bin_rows=200)
    taken = source_mixing.mix_sources(sized, params).collect()
    source = {i: s for i, s, _, _ in rows}
    total, target, own = Counter(), {}, Counter()
    for r in taken:
        assert 0 <= r.taken <= 2 * r["size"]
        total[source[r.doc_id]] += r.taken
        own[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(own.values()))
    assert all(target[s] - 40 <= total[s] <= target[s] <= 2 * own[s] for s in target)
    assert sorted(taken) == sorted(source_mixing.mix_sources(sized.repartition(5), params).collect())
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert source_mixing.mixed_documents(docs, labels).columns == docs.columns
    assert source_mixing.mixed_documents(nothing, labels).count() == 0


def test_mix_draws_as_one_sorted_list_would(spark):
    """Against a plain version, with one large source whose documents nearly all weigh the same, and repeated ids."""
    rows = [(i % 1900, "small" if i % 10 == 0 else "large", i * 7 % 50, 0.01 if i % 3 else 2.0) for i in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    params = source_mixing.MixParams(bin_rows=100)
    found = source_mixing.mix_sources(sized, params).collect()
    uniform = (F.pmod(F.xxhash64(F.lit(params.seed), "doc_id", "source"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = sized.withColumn("key", -F.ln(uniform) / F.col("quality")).collect()
    target = {r.source_size: r.target for r in found}
    expected = []
    for name in ("small", "large"):
        own = sorted((r.key, r.doc_id, r["size"]) for r in keyed if r.source == name)
        total = sum(size for _, _, size in own)
        whole, drawn = int(target[total] // total), set()
        budget = target[total] - whole * total
        for _ in range(1 + params.fill_rounds):
            gap, used = budget - sum(own[i][2] for i in drawn), 0
            for i, (_, _, size) in enumerate(own):
                if i not in drawn and size <= gap:
                    used += size
                    if used > gap:
                        break
                    drawn.add(i)
        expected += [(doc, size, (whole + (i in drawn)) * size) for i, (_, doc, size) in enumerate(own)]
    assert sorted((r.doc_id, r["size"], r.taken) for r in found) == sorted(expected)
