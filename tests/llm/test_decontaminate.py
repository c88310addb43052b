import random
import re

from tardy.llm import decontaminate
from tests.llm.corpora import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, size=10):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(name)
    return len(words), len(hit), sorted(found - {None})


def tables(spark, rng):
    items = [(str(i), prose(rng, rng.choice([1, 3, 9, 10, 11, 30]), "ab")) for i in range(25)]
    items += [("30", "Été à la plage, deux fois"), ("31", None), ("32", "..."), (None, prose(rng, 15)), items[3], ("2", "b b b b b b b b b b b b")]
    texts = [prose(rng, rng.randint(0, 80), "ab") for _ in range(40)]
    texts += [f"{prose(rng, 5)} {item} {prose(rng, 5)}" for _, item in items if item] + [None, "", "b " * 30, "été À la-plage; DEUX fois", "été à la plage deux fois"]
    return items, texts, spark.createDataFrame(items, "item_id string, text string")


def test_equals_comparing_all_windows(spark):
    items, texts, benchmark = tables(spark, random.Random(8))
    for most in (decontaminate.AUTOMATON_WORDS, 60):
        found = {r["doc_id"]: r for r in decontaminate.find_benchmark_words(documents(spark, texts), benchmark, automaton_words=most).collect()}
        for i, text in enumerate(texts):
            runs = found[i]["hit_runs"]
            assert (found[i]["n_words"], sum(runs[1::2]) - sum(runs[::2]), found[i]["items"]) == brute(text, items), (most, i)


def test_passages_are_cut_and_clean_documents_stay(spark):
    rng = random.Random(9)
    item, clean = prose(rng, 20), prose(rng, 50, "xyz")
    benchmark = spark.createDataFrame([("1", item)], "item_id string, text string")
    docs = documents(spark, [clean, f"{clean}. {item.upper()}! {clean}", f"{item} end", None])
    kept = {r["doc_id"]: r["text"] for r in decontaminate.remove_benchmark_passages(docs, benchmark).collect()}
    assert kept == {0: clean, 1: f"{clean}. ! {clean}", 3: None}
    assert decontaminate.remove_benchmark_passages(docs, benchmark.filter("item_id = 'x'")).count() == 4
    assert decontaminate.find_benchmark_words(docs.filter("doc_id < 0"), benchmark).count() == 0


def test_passages_are_cut_alike_in_one_and_in_many_groups(spark):
    rng = random.Random(10)
    items, texts, benchmark = tables(spark, rng)
    first, second = prose(rng, 30), prose(rng, 30)
    benchmark = benchmark.union(spark.createDataFrame([("40", first), ("41", second), ("42", " ".join(first.split()[25:] + second.split()[:5]))], benchmark.schema))
    # Three tenths of the words lie in each of two items; and an item runs over the border of two others.
    docs = documents(spark, [*texts, f"{first} {prose(rng, 40, 'xyz')} {second}", f"{prose(rng, 90, 'xyz')} {first} {second}", (3, texts[3])])
    one, many = ([tuple(r) for r in decontaminate.remove_benchmark_passages(docs, benchmark, automaton_words=most).collect()] for most in (1_000_000, 40))
    assert sorted(one, key=repr) == sorted(many, key=repr)
    kept = {r[0] for r in many}
    assert len(texts) not in kept and len(texts) + 1 in kept


def test_shared_items_are_not_held(spark):
    benchmark = spark.range(50).selectExpr("cast(id as string) as item_id", "concat('a b c ', id) as text")
    groups = decontaminate.item_groups(benchmark, 40)
    assert len(next(groups)) == 10 and sum(map(len, groups)) == 40
    shared = decontaminate.shared_groups(benchmark, 40)
    assert len(shared) == 5 and not any(hasattr(group, "_value") for group in shared)
