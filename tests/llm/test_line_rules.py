import random
from collections import Counter

from tardy.llm import line_rules
from tests.llm.corpora import documents, prose


def counts(text):
    text = text or ""
    words = text.split()
    lines = [line for line in text.split("\n") if line.split()]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_counts_of_single_documents(spark):
    rng = random.Random(1)
    texts = [prose(rng, 80, "ab") for _ in range(10)] + ["a a a a", "a b c a b c", "é ü # <b>\n x \n\n x \n x", None, "", "\n\n", "a b c"]
    found = {r["doc_id"]: r for r in line_rules.apply_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_symbols"], found[i]["n_dup_lines"], found[i]["n_repeat_words"]) == counts(text), text
        failed = found[i]["n_words"] < 50 or 100 * found[i]["n_repeat_words"] > 50 * found[i]["n_words"]
        assert found[i]["base_failed"] == failed and not (failed and found[i]["kept"])


def test_frequent_lines_deplete_documents(spark):
    rng = random.Random(2)
    banner = prose(rng, 40)
    texts = [f"{banner.upper() if i % 2 else banner}\n{prose(rng, 30)}" for i in range(25)]
    texts += [f"{banner}\n{prose(rng, 200)}"] + [prose(rng, 70)] * 30
    found = {r["doc_id"]: r for r in line_rules.apply_rules(documents(spark, texts, source="h")).collect()}
    assert [found[i]["kept"] for i in range(25)] == [False] * 25
    assert found[25]["n_removed"] == 40 and found[25]["kept"] and all(found[i]["kept"] for i in range(26, 56))
    assert line_rules.apply_rules(documents(spark, texts).filter("doc_id < 0")).count() == 0


def test_a_line_must_be_frequent_for_its_host(spark):
    rng = random.Random(3)
    greeting = prose(rng, 60)
    texts = [f"{greeting}\n{prose(rng, 5)}" for _ in range(30)] + [prose(rng, 2) for _ in range(300)]
    kept = lambda share: line_rules.apply_rules(documents(spark, texts, source="h"), most_share=share).filter("kept").count()
    assert (kept(0.05), kept(0.15)) == (0, 30)


def test_frequent_lines_leave_the_text_and_the_rest_is_judged(spark):
    rng = random.Random(4)
    menu = prose(rng, 30)
    articles = [prose(rng, 40) for _ in range(25)] + [prose(rng, 60), f"{prose(rng, 60)}\n\n{prose(rng, 3)}"]
    texts = [f"{menu}\n{article}" for article in articles] + [None, prose(rng, 60)]
    found = {r["doc_id"]: r for r in line_rules.apply_rules(documents(spark, texts, source="h")).collect()}
    assert [found[i]["text"] for i in range(len(texts))] == articles + texts[-2:]
    # With its menu an article of 40 words has over 50, and loses less than half of them.
    assert not any(found[i]["base_failed"] or found[i]["kept"] for i in range(25))
    assert [found[i]["kept"] for i in range(25, 29)] == [True, True, False, True]
