"""Perspectives of small made-up dialogues."""

from tidepool.llm.chat_views import perspectives

SCHEMA = "conv_id bigint, turn int, role string, text string, speaker string"


def test_rotation(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "ann", "Hi é!", ""), (1, 2, "bob", "Hello", ""), (1, 3, "ann", None, ""),
            (2, 0, "system", "alone", ""), (None, 0, None, "who?", "")]
    got = {(r.conv_id, r.speaker): r for r in perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (None, "unknown")}
    ann, bob = got[1, "ann"], got[1, "bob"]
    assert ann.text == "<|system|>\nBe kind.\n<|assistant|>\nHi é!\n<|user name=bob|>\nHello\n<|assistant|>\n\n"
    assert [ann.text[s.start:s.end] for s in ann.learn_spans] == ["Hi é!", ""]
    assert [bob.text[s.start:s.end] for s in bob.learn_spans] == ["Hello"]
    assert [t.role for t in bob.turns] == ["system", "user", "assistant", "user"]


def test_long_conversation_in_parts(spark):
    rows = [(7, k // 2, "ab"[k % 2], f"t{k}", "") for k in range(1000)] + [(8, 0, "a", "x", "")] * 3
    got = perspectives(spark.createDataFrame(rows, SCHEMA).repartition(6), part_turns=64).collect()
    for who in "ab":
        parts = sorted((r for r in got if r.conv_id == 7 and r.speaker == who), key=lambda r: r.part)
        assert [t.content for r in parts for t in r.turns] == [f"t{k}" for k in range(1000)]
        assert max(len(r.turns) for r in parts) == 64
    assert [len(r.turns) for r in got if r.conv_id == 8] == [3]
    assert perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
