"""Each operator against a plain version of the same rule, on made-up documents."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from formsight.llm import (
    decontamination,
    jaccard_join,
    language_id,
    lm_score,
    pii,
    quality_rules,
    sentencepiece_codec,
    substring_dedup,
    token_files,
    toxicity,
)
from tests.llm.conftest import story, words


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_passages_of_earlier_documents_go(docs, rows):
    first = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = by_id(substring_dedup.remove_repeated_passages(docs))
    for i, text, *_ in rows:
        w = words(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert got[i]["kept_text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))


@pytest.mark.parametrize("min_words, lengths", [(2, [2]), (5, [3, 5]), (13, [4, 7, 13]), (30, [4, 8, 15, 30])])
def test_passages_of_any_length(spark, min_words, lengths):
    assert substring_dedup.levels(min_words) == lengths
    texts = [story(1, 50), f"{story(2, 9)} {' '.join(story(1, 50).split()[7:40])} {story(3, 9)}", story(1, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(substring_dedup.remove_repeated_passages(docs, min_words))
    assert [got[i]["n_removed"] for i in range(3)] == [0, 33, 4 if min_words <= 4 else 0]


def shingles(text) -> set:
    w = words((text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_similar_documents_share_a_component(docs, rows):
    group = {r[0]: r[0] for r in rows}
    for (i, a, *_), (j, b, *_) in combinations(rows, 2):
        x, y = shingles(a), shingles(b)
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = {k: new if g == old else g for k, g in group.items()}
    got = by_id(jaccard_join.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {r[0]: (len(shingles(r[1])), group[r[0]]) for r in rows}


def test_large_components_meet_outsiders_once(spark, monkeypatch):
    # Members of a linked component of 100 and three outsiders, dealt to sides of 10.
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    members = spark.range(103).selectExpr("id as doc_id", "id < 100 as in_main", "10 as main_sides", "1 as other_sides")
    met = members.select("doc_id", "in_main", F.explode(jaccard_join._meetings(F.col("in_main"))).alias("m"))
    assert met.where("in_main").count() == 100 and met.where("not in_main").count() == 3 * 11
    assert met.where("in_main and (m.side > 9 or m.other <> 10) or not in_main and m.side <> 10").count() == 0


def test_benchmark_items_are_found_in_long_documents(spark, docs, rows):
    long = rows[12][1].split()
    items = [(1, " ".join(long[3000:3040]).upper()), (2, story(77, 40)), (3, "one two"), (4, None), (5, " ".join(long[5:18])), (6, "5678"), (7, "two one"), (8, "")]
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["contained"]) for r in found.collect()) == [(9, 3, 1.0), (10, 3, 1.0), (11, 6, 1.0), (12, 1, 1.0), (12, 5, 1.0)]


def test_tokens_come_back_from_files_in_order(spark, docs, rows, vocabularies, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(vocabularies, token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(file)
    token_files.write_tokens(docs, f"{tmp_path}/tokens", file)
    stored = token_files.read_tokens(spark, f"{tmp_path}/tokens")
    got, start = by_id(token_files.with_starts(stored, f"{tmp_path}/tokens")), 0
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (got[i]["tokens"], got[i]["start"]) == (ids, start)
        start += len(ids)


def test_added_tokens_keep_their_ids(spark, vocabularies, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(vocabularies, token_files.TOKENIZER)
    texts = ["plain text", "one <|endoftext|> two<|endoftext|>", None, "<|endoftext", "three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_tokens(docs, f"{tmp_path}/tokens", file)
    got = by_id(token_files.read_tokens(spark, f"{tmp_path}/tokens"))
    want = [Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [got[i]["tokens"] for i in range(5)] == [[*ids, token_files.END_ID] for ids in want] and 50256 in want[1]


def test_starts_follow_the_numbers_of_the_files(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    for i, part in enumerate(["part-00007", "part-99999", "part-100000"]):
        pq.write_table(pa.table({"doc_id": [2 * i, 2 * i + 1], "n_tokens": [3, 4], "tokens": pa.array([[1] * 3, [1] * 4], pa.list_(pa.int32()))}), f"{tmp_path}/{part}-x.parquet")
    got = by_id(token_files.with_starts(token_files.read_tokens(spark, str(tmp_path)), str(tmp_path)))
    assert [got[i]["start"] for i in range(6)] == [0, 3, 7, 10, 14, 17]


def test_pieces_spell_the_text(docs):
    encoded = sentencepiece_codec.encode_pieces(docs)
    assert encoded.columns == [*docs.columns, "piece_ids"]
    assert sentencepiece_codec.decode_pieces(encoded).where("decoded <> coalesce(text, '')").count() == 0


def test_unseen_identifiers_are_found_behind_learnt_words(spark):
    # The addresses are made up for the test.
    made = [(i, f"Hello there, please reach me at user{i}@mail.example today") for i in range(8)]
    made += [(100, "Now reach me at jo_at_home7 instead"), (101, None), (102, ""), (103, "row 7 of seat 9"), (104, "10.0.0.1 and 10.0.0.300")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    got = by_id(pii.find_personal_data(docs))
    assert [tuple(s) for s in got[100]["found"]] == [("email", 16, 27)]
    assert [tuple(s) for s in got[104]["forms"]] == [("ip", 0, 8)]
    assert not any(got[i]["forms"] or got[i]["found"] for i in (101, 102, 103))
    masked = by_id(pii.mask_personal_data(docs))
    assert masked[100]["text"] == "Now reach me at <email> instead" and masked[101]["text"] is None


@pytest.mark.parametrize("number", ["017 555 7713", "(017) 555-7713", "017 / 555 - 7713", "017.555.7713"])
def test_numbers_in_several_groups_are_masked_whole(spark, number):
    # The numbers are made up for the test.
    made = [(i, f"Hello there, please call me at +1 (017) 555-77{i} today") for i in range(10, 18)]
    made += [(100, f"Now call me at {number}, or ({number}) 3rd floor"), (101, f'Now call me at "{number}" 10.0.0.1')]
    masked = by_id(pii.mask_personal_data(spark.createDataFrame(made, "doc_id long, text string")))
    assert masked[100]["text"].startswith("Now call me at <phone>, or (")
    assert masked[101]["text"] == 'Now call me at "<phone>" <ip>'


def test_learnt_identifiers_are_found_wherever_they_stand(spark):
    # The addresses are made up for the test.
    made = [(i, f"Hello there, please reach me at user{i}@mail.example today") for i in range(8)]
    made += [(100, "Now reach me at jo_at_home7 or reach me at 7"), (101, "Ask for jo_at_home7, row 7"), (102, "jo_at_home7")]
    masked = by_id(pii.mask_personal_data(spark.createDataFrame(made, "doc_id long, text string")))
    assert [masked[i]["text"] for i in (100, 101, 102)] == ["Now reach me at <email> or reach me at <email>", "Ask for <email>, row 7", "<email>"]


def test_identifiers_behind_one_word_or_many_steps_away_are_found(spark):
    # The numbers and addresses are made up for the test.
    made = [(i, f"{story(i, 1)}{i}x Tel: +1 (017) 555-77{i}") for i in range(10, 18)] + [(20, "Tel: desk_phone_9")]
    # Each pair of words is trusted only once the name behind the pair before it is known.
    names = ["jo@mail.example", *[f"jo_at_home{k}" for k in range(6)]]
    for k, pair in enumerate(("ask aa", "try bb", "see cc", "use dd", "get ee", "say ff")):
        behind = [*[f"user{k}{n}@mail.example" for n in range(4)], names[k], names[k + 1]]
        made += [(100 + 10 * k + n, f"{pair} {value}") for n, value in enumerate(behind)]
    masked = by_id(pii.mask_personal_data(spark.createDataFrame(made, "doc_id long, text string")))
    assert masked[20]["text"] == "Tel: <phone>"
    assert masked[155]["text"] == "say ff <email>"


def test_spelled_words_make_a_distribution(docs, rows, vocabularies):
    model = lm_score.train(docs, F.col("doc_id") != 5, os.path.join(vocabularies, lm_score.VOCABULARY))
    got = by_id(lm_score.score_texts(docs, model))
    assert got[6]["score"] == got[7]["score"] < 0 and got[6]["n_tokens"] == 1
    learnt = {w for r in rows if r[0] != 5 for w in words((r[1] or "").lower())}
    assert got[5]["n_known"] == 1 + sum(w in learnt for w in words(rows[5][1]))
    # Texts with one word each, all different: their chances cannot exceed 1.
    assert sum(10 ** got[i]["score"] for i in (6, 9, 11)) < 1


@pytest.mark.parametrize("text, counts", [
    ("a b c a b c", (6, 6, 0, 0, 6)), ("a a a a", (4, 4, 0, 0, 4)), ("x|y\nx|y\n\n\n#", (3, 7, 3, 1, 0)), (None, (0, 0, 0, 0, 0)), ("p q r s p q r", (7, 7, 0, 0, 6)),
])
def test_text_statistics(spark, text, counts):
    docs = spark.createDataFrame([(1, text, "xx", None)], "doc_id long, text string, lang string, source string")
    row = quality_rules.text_statistics(docs).first()
    assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts


def test_texts_unlike_their_group_are_rejected(spark):
    made = [(i, story(i, 100 + i % 40)) for i in range(150)]
    made += [(900, " ".join(w + "###" for w in story(900, 120).split())), (901, None), (902, "short")]
    docs = spark.createDataFrame([(i, t, "xx", None) for i, t in made], "doc_id long, text string, lang string, source string")
    assert {i for i, r in by_id(quality_rules.judge_quality(docs)).items() if not r["kept"]} == {900, 901, 902}


def test_small_sources_and_languages_are_judged_by_larger_groups(spark):
    # All texts are made up; those from 900 on are damaged on purpose, in a large source, a small one, and a language of few texts.
    made = [(i, story(i, 100 + i % 40), "xx", "large" if i < 150 else "small" if i < 153 else "other") for i in range(160)]
    made += [(200 + i, story(200 + i, 90 + i), "yy", "small") for i in range(3)]
    broken = " ".join(w + "###" for w in story(900, 120).split())
    made += [(900, broken, "xx", "large"), (901, broken, "xx", "small"), (902, broken, "xx", None), (903, broken, "yy", "small"), (904, broken, "zz", "alone"), (905, broken, None, None)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(made, "doc_id long, text string, lang string, source string")))
    assert {i for i, r in got.items() if not r["kept"]} == set(range(900, 906)) and len(got) == len(made)


def test_partly_broken_texts_are_rejected_and_tables_kept(spark):
    # All texts are made up; 900 to 902 are damaged on purpose.
    made = [(i, story(i, 100 + i % 40)) for i in range(150)]
    plain, line = story(900, 120).split(), story(901, 28)
    made += [(900 + k, " ".join(w + " ###" * (i % (k + 2) == 0) for i, w in enumerate(plain))) for k in (0, 1)]
    made += [(902, f"{line} {story(902, 66)} {line}"), (903, " ".join(w + " |" * (i % 3 == 0) for i, w in enumerate(plain)))]
    docs = spark.createDataFrame([(i, t, "xx", None) for i, t in made], "doc_id long, text string, lang string, source string")
    got = by_id(quality_rules.judge_quality(docs))
    assert not any(got[i]["base_failed"] for i in (900, 901, 902, 903))
    assert {i for i, r in got.items() if i >= 900 and not r["kept"]} == {900, 901, 902}


def test_languages_of_new_texts(small_dir, spark):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = language_id.document_languages(spark, small_dir).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
    right, all_, low, high = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1)), F.min("score"), F.max("score")).first()
    assert right >= 0.97 * all_ and 0 <= low <= high <= 1


def test_every_label_is_learnt_however_many_there_are(spark):
    # Made-up languages with letters of their own, one of them rare, fitted in blocks of two.
    alphabets = {f"l{k}": "".join(chr(0x430 + 5 * k + j) for j in range(5)) for k in range(7)}
    made = [(i, "".join(a[int(c, 36) % 5] if c.isalnum() else c for c in story(i, 20)), lang) for k, (lang, a) in enumerate(alphabets.items()) for i in range(100 * k, 100 * k + (60 if k else 12))]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train(docs, F.col("doc_id") % 3 != 1, block_languages=2)
    got = language_id.identify_languages(docs.where("doc_id % 3 = 1"), model)
    assert len(model.blocks) == 4 and got.where("lang <> lang_pred or score < 0.5").count() == 0 < got.count()


def test_texts_without_letters_have_no_language(docs):
    got = by_id(language_id.identify_languages(docs, language_id.train(docs, F.lit(True))))
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {6, 7, 8, 11}


def test_misspelt_insults_score_like_insults(spark):
    # Made-up sentences; every other one holds a mild insult.
    made = [(i, story(i, 30) + (" you stupid clown " if i % 2 else " ") + story(i + 500, 30), i % 2) for i in range(300)]
    model = toxicity.train(spark.createDataFrame(made, "doc_id long, text string, toxic int"), F.lit(True))
    new = [(0, story(900, 60)), (1, story(901, 30) + " you stuupid clownn " + story(902, 30)), (2, None), (3, "")]
    got = by_id(toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model))
    assert got[0]["score"] < 0.5 < got[1]["score"] and got[2]["score"] == got[3]["score"]


def test_repeated_rows_and_rows_without_an_id_pass_the_stages_once(spark, tmp_path):
    # The address is made up for the test.
    leak = story(5, 30)
    texts = [(1, story(1, 60)), (1, story(1, 60)), (2, story(1, 60)), (None, story(1, 60)), (None, story(2, 60) + " jo@mail.example"), (None, f"{story(3, 60)} {leak}")]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmark, corpus_pipeline.without_personal_data):
        docs = stage(spark, docs, str(tmp_path))
    assert {tuple(r) for r in docs.collect()} == {(1, story(1, 60)), (None, story(2, 60) + " <email>")} and docs.count() == 2


def test_stages_keep_columns_with_any_name_and_texts_without_labels(spark, tmp_path):
    spark.createDataFrame([(1, story(500, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["id", "_id", "score", "_score", "lang_pred", "__score"]
    made = [(i, story(i, 60), None, *names) for i in range(20)] + [(90, "12 34", None, *names), (91, None, None, *names)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    for empty in (False, True):
        kept = docs.limit(0) if empty else docs
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, kept, str(tmp_path))
        rows = kept.collect()
        assert kept.columns == [*docs.columns, "piece_ids"]
        assert sorted(r["doc_id"] for r in rows) == ([] if empty else list(range(20))) and all([r[n] for n in names] == names for r in rows)
    labelled = corpus_pipeline.known_languages(spark, docs.withColumn("lang", F.lit("xx")), str(tmp_path))
    assert labelled.count() == 20 and sorted(labelled.columns) == sorted(docs.columns)


def test_empty_tables(spark, empty, vocabularies, tmp_path):
    items = spark.createDataFrame([(1, story(1, 20))], "item_id long, text string")
    file = os.path.join(vocabularies, lm_score.VOCABULARY)
    results = [
        substring_dedup.remove_repeated_passages(empty), jaccard_join.near_duplicates(empty), decontamination.contaminated(empty, items),
        sentencepiece_codec.encode_pieces(empty), pii.find_personal_data(empty), quality_rules.judge_quality(empty),
        lm_score.score_texts(empty, lm_score.train(empty, F.lit(True), file)),
        language_id.identify_languages(empty, language_id.train(empty, F.lit(True))),
        toxicity.score_toxicity(empty, toxicity.train(empty.withColumn("toxic", F.lit(1)), F.lit(True))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
