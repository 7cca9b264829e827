from reelstats.llm.preferences import CLOSE, OPEN, format_preferences

# Made-up chat turns: (pair_id, side, turn, role, text).
TURNS = [
    (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"), (1, "chosen", 2, "user", "more"),
    (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "go away"),
    (2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"),
    (3, "chosen", 0, None, None), (3, "chosen", 5, "assistant", f"a {OPEN} mark"),
    (4, "rejected", 0, "user", "only one side"),
    (5, "chosen", 0, "user", "a"), (5, "rejected", 0, "user", "b"),
    (6, "chosen", 1, "user", "q"), (6, "chosen", 2, "assistant", "long " * 20_000),
    (6, "rejected", 1, "user", "q"), (6, "rejected", 2, "assistant", ""),
    (None, "chosen", 0, "user", "no id"), (None, "other", 0, "user", "no side"),
]


def rendered(turns):
    return "".join(f"{OPEN}{role or ''}\n{(text or '').replace('<|', '< |')}{CLOSE}\n" for _, role, text in turns)


def test_prompt_and_completions_give_both_conversations(spark):
    df = spark.createDataFrame(TURNS, "pair_id long, side string, turn long, role string, text string")
    rows = {r.pair_id: r for r in format_preferences(df.repartition(3)).collect()}
    assert set(rows) == {t[0] for t in TURNS}
    for pair, r in rows.items():
        sides = {s: sorted((t[2:] for t in TURNS if t[0] == pair and t[1] == s), key=lambda t: t[0])
                 for s in ("chosen", "rejected")}
        a, b = ([t[1:] for t in sides[s]] for s in ("chosen", "rejected"))
        same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert r.shared_turns == same and r.prompt == rendered(sides["chosen"][:same])
        assert r.usable == (len(a) > same and len(b) > same)
        for s, turns in sides.items():
            assert r.prompt + "".join(p.text for p in r[s]) == rendered(turns)
            learned = [p.text for p in r[s] if p.trained]
            assert learned == [rendered([t]).split("\n", 1)[1] for t in turns[same:] if t[1] == "assistant"]
    assert format_preferences(df.limit(0)).count() == 0
