"""Text operators on small rows made up for these tests: against plain versions, round trips and odd rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from barflow.llm import bpe, language, lengths, line_templates, near_copies, packing, quality, surrogates

ODD = [None, "", " \n\t ", "one", "café 日本 <|endoftext|>it's", "a" * 5000, "same words here " * 3000]
DOCS = "doc_id long, text string, row string, node long, score string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdefilnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def table(spark, texts, first=0):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(first + k, x, "r", k, "s") for k, x in enumerate(texts)], DOCS)


def test_encoding_equals_the_library(spark):
    texts = [*ODD, " ".join(words(1, 300)), "\x1cx\x85y aaaa aaaaaaa", "<|endoftext|>", "ΣΑΣ İI"]
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_documents(table(spark, texts), path)
    got = {r.doc_id: r.token_ids for r in encoded.collect()}
    want = {k: library.encode(x or "", add_special_tokens=False).ids for k, x in enumerate(texts)}
    assert got == want
    decoded = {r.doc_id: r.decoded for r in bpe.decode_documents(encoded, path).collect()}
    assert decoded == {k: library.decode(x, skip_special_tokens=False) for k, x in want.items()}


def test_packing_places_every_token_once(spark):
    texts = [*ODD, ODD[-1], *(" ".join(words(k, 40 * k)) for k in range(60))]
    path = bpe.vocabulary_path()
    rows = packing.pack_documents(table(spark, texts), path, capacity=512).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.length))
    for pieces in [*sequences.values(), *documents.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
    assert all(sum(n for _, n in x) <= 512 for x in sequences.values())
    library = Tokenizer.from_file(path)
    assert {k: sum(n for _, n in x) for k, x in documents.items()} == {
        k: 1 + len(library.encode(x or "", add_special_tokens=False).ids) for k, x in enumerate(texts)}
    assert len(sequences) <= 11 / 9 * -(-sum(r.length for r in rows) // 512) + 1  # what best fit guarantees
    assert packing.pack_documents(table(spark, []), path).count() == 0


@pytest.mark.parametrize("counts", [{10: 1}, {6: 3, 4: 3, 5: 1}, {7: 2, 3: 1, 2: 5, 1: 1}, {4: 5}, {9: 2, 8: 2, 2: 1}])
def test_plan_is_as_small_as_any(counts):
    def fewest(pieces, rooms):
        if not pieces:
            return len(rooms)
        best = fewest(pieces[1:], [*rooms, 10 - pieces[0]])
        for room in {x for x in rooms if x >= pieces[0]}:
            left = list(rooms)
            left[left.index(room)] -= pieces[0]
            best = min(best, fewest(pieces[1:], left))
        return best

    assert packing.Plan(counts, 10).sequences == fewest(sorted((x for x, n in counts.items() for _ in range(n)), reverse=True), [])


def test_length_histogram_answers_every_limit(spark):
    sizes = [0, 3, 3, 7, 1500, 1500, 2100]
    histogram = lengths.length_histogram(spark.createDataFrame([(x,) for x in [*sizes, None]], "n_tokens int"))
    sizes.append(0)
    for r in histogram.collect():
        assert r.documents_at_least == sum(x >= r.length for x in sizes)
        assert r.tokens_at_least == sum(x for x in sizes if x >= r.length)
        assert r.tokens_kept == sum(min(x, r.length) for x in sizes)
        assert r.documents_share == sum(x <= r.length for x in sizes) / len(sizes)
    for r in lengths.tokens_for_limits(histogram, [1, 5, 5000]).collect():
        assert (r.tokens_kept, r.documents_cut) == (
            sum(min(x, r.context_limit) for x in sizes), sum(x > r.context_limit for x in sizes))


def test_quality_counts_equal_a_plain_version(spark):
    texts = [*ODD, " ".join(words(3, 90)), "a b c a b c\nx\nx\n\n\n#$% a b c", "p q r s p q r"]
    rows = quality.assess_quality(table(spark, texts), [0.0] * quality.CELLS).select("row.doc_id", "*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (len(found) >= 50 and 100 * len(repeated) <= 50 * len(found))


def test_quality_tells_noise_from_trusted_text(spark):
    usual = words(5, 400)
    good = [" ".join(random.Random(k).choices(usual, k=120)) for k in range(60)]
    noise = [" ".join(x + "###" for x in random.Random(k).choices(usual, k=120)) for k in range(60)]
    docs = table(spark, good + noise)
    labels = spark.createDataFrame([(k, int(k < 60), 0) for k in range(0, 120, 2)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0


def test_near_copies_are_grouped_and_others_left_alone(spark):
    base = words(7, 200)
    texts = [" ".join(base)]
    for k in range(40):  # each copy changes up to three words of its own
        copy = list(base)
        for i in range(k % 4):
            copy[(37 * k + 61 * i) % 200] = f"new{k}{i}"
        texts.append(" ".join(copy))
    others = [" ".join(words(100 + k, 150)) for k in range(20)]
    short = ["yes no", "yes no", "no yes"]
    docs = table(spark, [*texts, *others, *short, *ODD[:3], None])
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()}
    assert {groups[k] for k in range(len(texts))} == {0}
    at = len(texts) + len(others)
    assert groups[at + 1] == at
    alone = [k for k in groups if k >= len(texts) and k != at + 1]
    assert all(groups[k] == k for k in alone)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, *sorted(alone)]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_near_copies_of_copies_are_grouped_as_by_all_pairs(spark):
    rng, texts, group = random.Random(4), [], {}
    for family in range(60):
        versions = [words(1000 + family, 200)]
        while len(versions) < 25:  # each version edits a few words of an earlier one
            version = list(rng.choice(versions))
            for _ in range(rng.randint(2, 4)):
                version[rng.randrange(200)] = f"new{rng.random()}"
            versions.append(version)
        runs = [near_copies.weighted_shingles([" ".join(x).encode()])[:2] for x in versions]
        for k, one in enumerate(runs):
            near = {group[len(texts) + i] for i in range(k)
                    if near_copies.probability_jaccard(*one, *runs[i]) > near_copies.SIMILARITY - 1e-9}
            group[len(texts) + k] = first = min(near, default=len(texts) + k)
            group = {x: first if y in near else y for x, y in group.items()}
        texts += [" ".join(x) for x in versions]
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, texts)).collect()}
    assert {k: (got[k], x) for k, x in group.items() if got[k] != x} == {}


def test_few_texts_of_a_large_family_are_compared(spark, monkeypatch):
    """Copies that are too far from the common text to be near copies aren't all compared with one another."""
    base, texts, compared = words(11, 200), [], []
    rng = random.Random(5)
    for k in range(240):
        copy = list(base)
        for i in rng.sample(range(200), 1 + k % 7):
            copy[i] = f"new{k}x{i}"
        texts.append(" ".join(copy))
    runs = [near_copies.weighted_shingles([x.encode()])[:2] for x in texts]
    group = list(range(len(texts)))
    for k, one in enumerate(runs):
        near = {group[i] for i in range(k)
                if near_copies.probability_jaccard(*one, *runs[i]) > near_copies.SIMILARITY - 1e-9}
        group[k] = min(near, default=k)
        group = [group[k] if x in near else x for x in group]
    similar_pairs = near_copies.similar_pairs

    def counted(pairs, texts):
        compared.append(pairs.count())
        return similar_pairs(pairs, texts)

    monkeypatch.setattr(near_copies, "similar_pairs", counted)
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, texts)).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) > 30
    assert sum(compared[1:]) < 2_500


def test_recurring_lines_go_and_copies_stay(spark):
    bodies = [[" ".join(words(10 * k + i, 20)) for i in range(5)] for k in range(8)]
    notice = "Copyright {} by the makers of this page, all rights are theirs"
    mixed = ["\n".join([*body, notice.format(1990 + k)]) for k, body in enumerate(bodies)]
    copied = "\n".join(" ".join(words(900 + i, 12)) for i in range(4))
    docs = table(spark, [*mixed, *[copied] * 7, *ODD])
    got = line_templates.drop_recurring_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == dict(
        enumerate([*("\n".join(x) for x in bodies), *[copied] * 7, *ODD]))


def test_short_pages_lose_a_long_notice_and_near_copies_keep_their_lines(spark):
    notice = "\n".join(" ".join(words(500 + i, 12)) for i in range(2))  # over half of each page that has it
    pages = [" ".join(words(600 + k, 20)) for k in range(8)]
    base = [words(700 + i, 20) for i in range(6)]
    copies = []
    for k in range(7):
        copy = [list(x) for x in base]
        copy[k % 6][3 + k] = f"new{'abcdefg'[k]}"
        copies.append("\n".join(map(" ".join, copy)))
    got = line_templates.drop_recurring_lines(table(spark, [*(f"{x}\n{notice}" for x in pages), *copies]))
    assert {r.doc_id: r.text for r in got.collect()} == dict(enumerate([*pages, *copies]))
    assert line_templates.drop_recurring_lines(table(spark, pages).limit(0)).count() == 0


def test_pairs_in_blocks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", 5_000)  # some four texts
    near_copies.ensure_checkpoint_dir(spark)
    rng, base = random.Random(8), words(9, 200)
    texts = [" ".join(x if rng.random() > k / 1500 else f"n{rng.random()}" for x in base) for k in range(60)]
    runs = [near_copies.weighted_shingles([x.encode()])[:2] for x in texts]
    pairs = [(i, j) for i in range(60) for j in range(i + 1, 60)]
    want = {(i, j) for i, j in pairs if near_copies.probability_jaccard(*runs[i], *runs[j]) > near_copies.SIMILARITY - 1e-9}
    got = near_copies.similar_pairs(spark.createDataFrame(pairs, "a long, b long"),
                                    spark.createDataFrame([*enumerate(texts), (3, texts[3])], "node long, text string"))
    found = [tuple(x) for x in got.collect()]
    assert set(found) == want and len(found) == len(want) and 0 < len(want) < len(pairs)


def test_surrogates_keep_form_and_identity(spark):
    # names, numbers and passwords are made up for this test
    texts = ["Mrs. Anna Berg wrote to anna.berg@mail.example.com, call +1 (988) 555-2485",
             "Mrs. Berg: 988-555-2485, 10.20.30.40, password=abc123def456 card 4111 1111 1111 1111.", *ODD]
    rows = {r["row"]["doc_id"]: r for r in surrogates.replace_private_data(table(spark, texts), "k").collect()}
    one, two = rows[0].text, rows[1].text
    assert [x["kind"] for x in rows[0].entities] == ["person", "email", "phone"]
    assert [x["kind"] for x in rows[1].entities] == ["person", "phone", "ip_address", "secret", "card"]
    for old in ("Berg", "anna.berg", "555-2485", "10.20.30.40", "abc123def456", "4111 1111 1111 1111"):
        assert old not in one + two
    assert re.search(r"Mrs\. \w+a (\w+) wrote", one)[1] == re.search(r"Mrs\. (\w+):", two)[1]
    assert re.sub(r"\D", "", one)[-10:] == re.sub(r"\D", "", two)[:10]
    card = re.sub(r"\D", "", two[-20:])
    assert surrogates.check_digit(card[:-1]) == int(card[-1])
    assert [rows[k + 2].text for k in range(len(ODD))] == ODD


def test_surrogates_for_secrets_of_letters_only(spark):
    # the password and the token are made up for this test
    texts = ["password: correcthorse", "use ghp_abcdefghijklmnopqrstuv here"]
    rows = surrogates.replace_private_data(table(spark, texts), "k").collect()
    assert [[x["kind"] for x in r.entities] for r in rows] == [["secret"], ["service_token"]]
    assert not any(x in r.text for r in rows for x in ("correcthorse", "abcdefghijklmnopqrstuv"))


def test_surrogates_for_every_mention_of_a_name():
    # the names are made up for this test
    text = "Anna wrote. Mrs. Anna Berg came; Anna Berg left. Berg's dog, the Bergen line. Mr. McDonald and Mme O'Neill \u00e9taient l\u00e0"
    new, entities = surrogates.with_surrogates(text, b"k")
    given, family = re.search(r"Mrs\. (\w+) (\w+) came", new).groups()
    assert new.startswith(f"{given} wrote. Mrs. {given} {family} came; {given} {family} left. {family}'s dog, the Bergen line.")
    assert not re.search(r"\b(?:Anna|Berg|McDonald|O'Neill)\b", new) and new.endswith(" \u00e9taient l\u00e0")
    assert [x["kind"] for x in entities] == ["person"] * 6


@pytest.mark.parametrize("number", ["06 12 34 56 78", "0612345678", "030 12345678", "0176/1234567", "020 7946 0958", "612 34 56 78",
                                    "912 345 678"])
def test_surrogates_for_national_phone_numbers(number):
    # the numbers are made up for this test
    new, entities = surrogates.with_surrogates(f"Tel. {number}, 01-02-2020", b"k")
    assert [(x["kind"], x["length"]) for x in entities] == [("phone", len(number))]
    assert number not in new and new.endswith(", 01-02-2020")


@pytest.mark.parametrize("text", [
    "612.345.678 Euro", "700 000 000 habitants", "at 1712345678901 ms", "ISBN 9783161484100", "number 4111111111111112"])
def test_numbers_that_are_no_private_data_stay(text):
    assert surrogates.with_surrogates(text, b"k") == (text, [])


def test_common_words_stay_where_they_are_no_names():
    # the names are made up for this test
    new, _ = surrogates.with_surrogates("Mr. White met the press at the White House. Mr. Will May left; Will you? In May. Will May did", b"k")
    assert "the White House" in new and "Will you? In May." in new
    assert "Mr. White" not in new and "Will May" not in new


def test_surrogates_for_addresses_birth_dates_and_accounts():
    # the person and the account number are made up for this test
    text = "lives at 12 Elm Street, born 1980-02-29, geboren am 03.04.1975, Lindenstra\u00dfe 5, DE89 3704 0044 0532 0130 00"
    new, entities = surrogates.with_surrogates(text, b"k")
    assert [x["kind"] for x in entities] == ["address", "birth_date", "birth_date", "address", "iban"]
    assert not any(x in new for x in ("Elm", "1980-02-29", "03.04.1975", "Linden", "3704 0044"))
    assert re.search(r"born 198\d-\d\d-\d\d, geboren am \d\d\.\d\d\.197\d, ", new)
    account = new.split(", ")[-1]
    assert account[:2] == "DE" and int(account[2:4]) == surrogates.iban_check("DE", account[4:])


@pytest.mark.parametrize("run", ["a", "a.", "7", "x@", "A", "a-", "password", "+1 "])
def test_surrogates_take_linear_time_on_long_runs(run):
    for text in (run * 300_000, f"token={run * 300_000}", run * 300_000 + "@example.com"):
        start = time.process_time()
        surrogates.with_surrogates(text, b"k")
        assert time.process_time() - start < 30  # over an hour if it grew with the square


@pytest.mark.parametrize("size", [2, 3, 10, 1000])
def test_surrogates_never_collide(size):
    other = surrogates.Permutation(b"key", size).other
    assert sorted(map(other, range(size))) == list(range(size))
    assert all(other(x) != x for x in range(size))


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcdeghi", "bb": "klmnopqr", "cc": "stuvwxyz"}
    def text(lang, k):
        rng = random.Random(f"{lang}{k}")
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(rng.randint(3, 60)))
    known = spark.createDataFrame([(text(x, k), x) for x in letters for k in range(80)] + [(None, "aa"), ("abc", None)],
                                  "text string, lang string")
    network = language.train_language_network(known)
    asked = [(x, text(x, k)) for x in letters for k in range(100, 130)]
    rows = language.predict_languages(table(spark, [*(t for _, t in asked), None, "", "12 34"]), network).collect()
    got = {r["row"]["doc_id"]: r for r in rows}
    assert sum(got[k].lang_pred == x for k, (x, _) in enumerate(asked)) >= 0.95 * len(asked)
    assert [(got[len(asked) + k].lang_pred, got[len(asked) + k].score) for k in range(3)] == [("und", 0.0)] * 3
    assert language.train_language_network(known.limit(0)) is None


def test_language_is_learned_from_all_of_a_text(spark):
    """Made-up languages: texts of both begin with the same long notice, so only what follows tells them apart."""
    rng = random.Random(8)
    body = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))
    notice = body("mnopq", 300)
    rows = [(lang, f"{notice} {body(letters, 900)}") for lang, letters in (("x", "abcde"), ("y", "vwxyz")) for _ in range(60)]
    network = language.train_language_network(spark.createDataFrame(rows, "lang string, text string"))
    unseen = [(i, body("abcde" if i % 2 else "vwxyz", 40)) for i in range(40)]
    found = language.predict_languages(spark.createDataFrame(unseen, "doc_id long, text string"), network).collect()
    assert sum((r.lang_pred == "x") == bool(r.row.doc_id % 2) for r in found) >= 39
