"""Benchmark items in documents.  Texts and questions are made up for the test."""

from courtflow.llm.decontamination import drop_contaminated, find_benchmark_items
from courtflow.llm.queries import contaminated_documents, table

ASKED = "A train with {a} wagons leaves the town of {x} and drives {a} km to {y} before it turns back to {x} for {b} minutes."


def test_items_with_other_values(spark):
    item = ASKED.format(a=12, x="Orla", y="Penn", b=3.5)
    rows = [
        (1, f"Some text. {item} And more."),
        (2, item.upper().replace("ORLA", "Orla").replace("PENN", "Penn")),
        (3, ASKED.format(a=40, x="Brun", y="Zell", b="1,200")),
        (4, ASKED.format(a=40, x="Brun", y="Zell", b=7).replace("back to Brun", "back to Wick").replace("40 km", "41 km")),
        (5, "A train leaves the town and drives on before it turns."),
        (6, None),
        (7, ""),
        (None, item),
    ]
    items = [(10, item), (9, item), (11, None), (12, "too short"), (None, "this one has no id but more than enough words")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(1, 9): True, (2, 9): True, (3, 9): False, (None, 9): True}
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {4, 5, 6, 7, None}
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0


def found_in(spark, texts, item):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    return {r.doc_id: (r.n_windows, r.verbatim) for r in found.collect()}


def test_items_in_other_case(spark):
    item = "In April Natalia sold clips to Ángel and Maria, and then in May Natalia sold half as many clips to Óscar."
    assert found_in(spark, [item.lower(), item.upper(), item.title()], item) == {i: (14, True) for i in range(3)}


def test_equal_values_with_different_replacements(spark):
    start = "Every morning the baker carries all of the fresh bread from the old oven to the front of the shop where"
    item = start + " Orla buys 2 loaves for 2 days and Orla pays with coins."
    texts = [item.replace("2 days", "5 days"), item.replace("2 l", "3 l").replace("2 d", "7 d"), item.replace("and Orla", "and Penn")]
    assert found_in(spark, texts, item) == {0: (26, False), 1: (26, False), 2: (22, True)}


def test_short_items(spark):
    texts = ["From the quiz What is the capital of France", "What is, the capital of france?", "the capital of France"]
    assert found_in(spark, texts, "What is the capital of France?") == {0: (1, True), 1: (1, True)}
    item = "Natalia has 12 green apples and eats one every day."
    texts = [f"From the quiz {item}", "So. " + item.replace("Natalia", "Maria"), "the quiz " + item.replace("Natalia", "Maria")]
    assert found_in(spark, texts, item) == {0: (3, True), 1: (3, False), 2: (3, False)}


def test_shared_instructions_and_variants(spark):
    # An instruction opens fifty made-up items; one of them has a variant with other values.
    opening = "Read the question below with care and give the right answer as one short sentence of your own."
    questions = [f"Why does river{n} bend near rock{n} where tree{n} and tree{n} meet the old road{n} to hill{n} after lake{n}" for n in range(50)]
    questions.append("How long does Orla walk from the mill to the town if she walks 3 km in an hour and rests for 10 minutes")
    questions.append(questions[-1].replace("Orla", "Penn").replace("3 km", "4 km"))
    benchmark = spark.createDataFrame([(n, f"{opening} {q}") for n, q in enumerate(questions)], "item_id long, text string")
    texts = [opening, f"{opening} And so on.", f"{opening} {questions[7]}", questions[7], questions[50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(2, 7), (3, 7), (4, 50), (4, 51)}


def test_common_phrases_cost_no_document(spark):
    docs = spark.createDataFrame([(1, "Yes, of course.", 0), (2, "What is the capital of France", 0)], "doc_id long, text string, found int")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "What is the capital of France?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()} == {(1, 1), (2, 2)}
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [1]


def test_documents_that_hold_whole_items(spark, sf01):
    docs = {r.doc_id: " ".join((r.text or "").split()) for r in table(spark, sf01, "documents").collect()}
    items = [" ".join(r.text.split()) for r in table(spark, sf01, "benchmark").collect() if r.text]
    holders = {i for i, text in docs.items() if any(item in text for item in items)}
    assert holders and {r.doc_id for r in contaminated_documents(spark, sf01).collect()} == holders
