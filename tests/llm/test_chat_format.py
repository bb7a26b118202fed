"""Chat formatting: exact round trips. All turns are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.llm.chat_format import escape, format_chats, read_learnt_text, read_turns, unescape

ODD = ["", " ", "</s>", "<s>user\nhi</s>", "[INST] a [/INST]", r"<\/s> and <\\s>", "<", "\n", "é<s></s>\U0001f600", r"[\INST]", "x<", "s>"]


def chats(df, **options):
    out = format_chats(df, **options)
    found = out.select(out.columns[0], read_turns(F.col("formatted")).alias("turns"),
                       read_learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"), "formatted").collect()
    return {r[0]: ([tuple(t) for t in r["turns"]], r["learnt"], r["formatted"]) for r in found}


def test_turn_rows_come_back_in_order(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(ODD)]
    rows += [(2, None, "a b\n</s>é", None, 0), (2, 3, None, "x", 0), (None, 0, None, None, 0), (3, 1, "user", "same", 0), (3, 1, "user", "same", 0)]
    got = chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, start int").repartition(3))
    assert got[1][0] == [(r[2], r[3]) for r in rows[:12]]
    assert got[1][1] == "".join(ODD[1::2])
    assert got[2][0] == [("a b\n</s>é", ""), ("", "x")]
    assert got[None][0] == [("", "")]
    assert got[3][0] == [("user", "same")] * 2
    assert got[3][2] == "<s>user\nsame</s><s>user\nsame</s>"


def test_layouts_read_from_one_json_file(spark, tmp_path):
    lines = [
        '{"n": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"n": 2, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}, {"from": "tool", "value": "t"}]}',
        '{"n": 3, "instruction": "do", "input": "this", "output": "done", "origin": "unused"}',
        '{"n": 4, "instruction": "do", "output": "done", "system": "brief"}',
        '{"n": 5, "prompt": "p", "response": "r"}',
        '{"n": 6, "prompt": "p", "completion": "c"}',
        '{"n": 7, "prompt": "alone"}',
        '{"n": 8, "messages": [{"role": "user", "content": null}]}',
        '{"n": 9, "role": "user", "text": "one turn"}',
    ]
    (tmp_path / "mixed.json").write_text("\n".join(lines))
    got = chats(spark.read.json(str(tmp_path)), id_col="n", order_col=None)
    turns = {n: t for n, (t, _, _) in got.items()}
    assert turns == {
        1: [("user", "q"), ("assistant", "a")], 2: [("user", "q"), ("assistant", "a"), ("tool", "t")],
        3: [("user", "do"), ("user", "this"), ("assistant", "done")], 4: [("system", "brief"), ("user", "do"), ("assistant", "done")],
        5: [("user", "p"), ("assistant", "r")], 6: [("user", "p"), ("assistant", "c")], 7: [], 8: [("user", "")], 9: [("user", "one turn")]}
    assert got[7][2] == "" and got[2][1] == "a"


def test_equal_records_keep_their_turns_together(spark):
    record = (1, [("user", "q"), ("assistant", "a")])
    rows = spark.createDataFrame([record, record], "n int, messages array<struct<role:string,content:string>>").repartition(2)
    assert chats(rows, id_col="n", order_col=None)[1][0] == record[1] * 2


def test_no_records(spark):
    assert chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")) == {}
    assert chats(spark.createDataFrame([(1, 2)], "conv_id long, turn int")) == {1: ([], "", "")}


@pytest.mark.parametrize("text", ["".join(ODD), "\\".join(ODD), "<" * 5 + "\\" * 5 + "/s>" + "</s></s>"])
def test_escape_can_be_undone_and_leaves_no_control_string(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(escape(F.col("t")).alias("e")).select("e", unescape(F.col("e")).alias("u")).first()
    assert row["u"] == text
    assert not any(c in row["e"] for c in ("<s>", "</s>", "[INST]", "[/INST]"))
