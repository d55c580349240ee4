import random
from collections import Counter

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    numbered,
    odd_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tillbook.llm.decontamination import drop_contaminated, find_contamination
from tillbook.llm.queries import template_decontamination

BENCHMARK_SCHEMA = "item_id long, text string"
# All questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{} walks {} {} with {}, and then {} walks {} {} alone. How far is that in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 5, "miles"
)
CHINESE_TEMPLATE = "小明有{}个苹果，他给了小红{}个，请问他还剩几个苹果？"
WEIGHTS_TEMPLATE = "Add {} kg {} g, {} kg {} g and {} kg {} g."
FARM_TEMPLATE = "{} keeps {} cows and {} goats on a farm and sells {} of them. How many animals are left?"
STORY_TEMPLATE = "{} went to the market, bought {} pears and sat down by the old well for a rest. {} slept."
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, "What is the square root of 144 anyway?"),
    (3, "Continue: 2 3 5 7 11 13 17 19 23 29 31 37 41"),
    (4, "What is it?"),
    (5, None),
    (6, ""),
    (None, generate_text(77, 20)),
    (10, "Who discovered radioactive polonium isotopes?"),
    (11, "Quux"),
    (12, CHINESE_TEMPLATE.format("五", "两")),
    (13, WEIGHTS_TEMPLATE.format(3, 200, 5, 750, 2, 40)),
    (14, FARM_TEMPLATE.format("Ann", 4, 4, 3)),
    (15, STORY_TEMPLATE.format("Alice", 3, "Alice")),
]
CONTAMINATED_TEXTS = {
    ORIGINAL_QUESTION: 1,
    ORIGINAL_QUESTION.upper().replace(" ", "\n"): 1,
    ORIGINAL_QUESTION.title(): 1,
    QUESTION_TEMPLATE.format("Zoë", "1,200.5", "km", "Yusuf", "Zoë", "seven", "km"): 1,
    "what is the square root of 81 anyway": 2,
    BENCHMARK_ITEMS[3][1]: 3,
    generate_text(77, 20): None,
    "What is it?": 4,
    "who discovered radioactive polonium isotopes": 10,
    "quux": 11,
    "题目" + CHINESE_TEMPLATE.format("五", "两") + "答案": 12,
    CHINESE_TEMPLATE.format("二十三", 7): 12,
    WEIGHTS_TEMPLATE.format(1, 350, 9, 25, 4, 600): 13,
    FARM_TEMPLATE.format("Bo", 6, 8, 5): 14,
    STORY_TEMPLATE.format("Carol", 9, "Carol"): 15,
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Zoë", 4, "km", "Yusuf", "Xavier", 7, "hours"),
    "Alice walks 3 miles with Bob on most days of the week, whatever the weather.",
    "Continue: 1 2 3 4 5 6 7 8 9 10 11 12 13",
    "Who discovered radioactive isotopes? Quuxes.",
    "1 kg 350 g, 9 kg 25 g, 4 kg 600 g, 7 kg 5 g and 2 kg 1 g",
    STORY_TEMPLATE.format("Carol", 9, "Dave"),
]


def wrap_in_documents(texts, first_id: int) -> list[tuple]:
    return [
        (n, f"{generate_text(n, 30)} {t} {generate_text(-n, 9)}", "a")
        for n, t in enumerate(texts, first_id)
    ]


def test_flags_reparameterised_questions_but_not_inconsistent_substitutions(spark):
    leaked = wrap_in_documents(CONTAMINATED_TEXTS, 100)
    clean = wrap_in_documents(CLEAN_TEXTS, 200) + odd_rows()
    docs = with_conflicting_columns(documents(spark, leaked + leaked[:1] + clean))
    benchmark = with_conflicting_columns(
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    result = find_contamination(docs, benchmark).collect()
    assert len(result) == docs.count()
    hits = sorted((row.doc_id, row.item_id) for row in result if row.contaminated)
    assert hits == [(100, 1), *enumerate(CONTAMINATED_TEXTS.values(), 100)]
    assert all(row.contaminated == (row.n_windows > 0) for row in result)
    assert row_multiset(drop_contaminated(docs, benchmark)) == row_multiset(
        with_conflicting_columns(documents(spark, clean))
    )


def test_distinguishes_exact_from_reparameterised_matches(spark):
    expected = {
        STORY_TEMPLATE.format("Alice", 3, "Alice"): (True, False),
        STORY_TEMPLATE.format("Carol", 3, "Carol"): (True, True),
        STORY_TEMPLATE.format("Carol", 9, "Carol"): (False, True),
        STORY_TEMPLATE.format("Carol", 3, "Dave"): (True, False),
        STORY_TEMPLATE.format("Carol", 9, "Dave"): (False, False),
    }
    result = find_contamination(
        documents(spark, numbered(expected)),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    )
    assert [row[-2:] for row in sorted(result.collect())] == list(expected.values())


def test_matches_brute_force_on_random_items(spark):
    rng = random.Random(4)
    pools = [
        ["has", "more", "than", "gives"],
        ["1", "2", "30"],
        ["kg", "km"],
        ["Ann", "Bo", "Cy"],
    ]

    def generate_item() -> list[str]:
        token_pools = rng.choices(
            pools, [rng.choice([1, 8]), 3, 1, 2], k=rng.randint(3, 30)
        )
        return list(map(rng.choice, token_pools))

    def mutate(tokens: list[str]) -> list[str]:
        noise_rate = rng.choice([0, 0, 0.03, 0.2])
        start = rng.choice([0, 0, 2])
        slot_pools = [pool for pool in pools[1:] if rng.random() < 0.6]
        substitutions = {
            token: rng.choice(pool) for pool in slot_pools for token in pool
        }
        token_pools = (
            next(pool for pool in pools if token in pool) for token in tokens
        )
        return [
            (
                rng.choice(pool)
                if rng.random() < noise_rate
                else substitutions.get(token, token)
            )
            for token, pool in zip(tokens, token_pools)
        ][start:]

    items = [generate_item() for _ in range(25)]
    items += map(mutate, items[:10])
    texts = [
        mutate(rng.choice(items)) + rng.choice([[], generate_item()])
        for _ in range(300)
    ]
    docs = documents(spark, numbered(map(" ".join, texts)))
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items)))
    )
    expected = [
        (n, *brute_force.contamination(text, items)) for n, text in enumerate(texts)
    ]
    assert sorted(map(tuple, find_contamination(docs, benchmark).collect())) == expected
    assert sorted(Counter(row[-2:] for row in expected).values())[-4] > 10


def test_flags_only_sample_documents_containing_a_benchmark_item(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    items = [row["text"] for row in read_sample_rows(data_dir, "benchmark")]
    expected_ids = {
        doc["doc_id"]
        for doc in read_sample_rows(data_dir)
        if any(i in doc["text"] for i in items)
    }
    result = (
        template_decontamination(spark, str(data_dir)).filter("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in result} == expected_ids


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, odd_rows())
    assert row_multiset(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, []))
    ) == row_multiset(docs)
