import pytest

from larder.llm import chat

# All turns are made up for the tests.
SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TALK = [("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "bye")]


def log(spark, *conversations):
    return spark.createDataFrame([(conv_id, turn, role, text) for conv_id, turns in conversations
                                  for turn, (role, text) in enumerate(turns)], SCHEMA)


def kept(turns):
    return sorted(r.conv_id for r in chat.maximal_conversations(turns).collect())


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_snapshots_collapse_into_the_longest(spark, monkeypatch, turns_per_part):
    monkeypatch.setattr(chat, "TURNS_PER_PART", turns_per_part)
    other = TALK[:3] + [("user", "something else")]
    turns = log(spark, (1, TALK[:1]), (2, TALK[:3]), (3, TALK), (4, TALK), (5, other), (6, TALK[1:]))
    assert kept(turns) == [3, 5, 6]
    assert {r.conv_id: r.n_copies for r in chat.maximal_conversations(turns).collect()}[3] == 2
    parts = chat.format_conversations(turns).filter("conv_id = 5").orderBy("part").collect()
    assert "".join(r.text for r in parts) == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in other)
    assert {r.n_turns for r in parts} == {4}


def test_matches_brute_force(spark, data_root):
    turns = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")
    talks = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        talks.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    whole = {}
    for conv_id, talk in talks.items():
        whole.setdefault(tuple(talk), conv_id)
    prefixes = {t[:n] for t in whole for n in range(1, len(t))}
    assert kept(turns) == sorted(c for t, c in whole.items() if t not in prefixes)


def test_odd_rows(spark):
    rows = [(1, 0, None, "a"), (1, 0, None, "a"), (1, 1, "user", None), (2, 0, None, "a"), (None, 0, "user", "b"),
            (3, None, "user", "c"), (4, 0, "user", ""), (5, 0, "user", None)]
    found = {r.conv_id: r.text for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "<|im_start|>unknown\na<|im_end|>\n<|im_start|>user\n<|im_end|>\n",
                     3: "<|im_start|>user\nc<|im_end|>\n", 4: "<|im_start|>user\n<|im_end|>\n",
                     5: "<|im_start|>user\n<|im_end|>\n"}
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_python_runs_in_the_plan(spark):
    plan = chat.format_conversations(log(spark, (1, TALK)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
