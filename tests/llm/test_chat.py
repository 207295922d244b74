from rebill.llm.chat import format_chats

SCHEMA = "conv_id long, turn long, role string, text string, text_a string"

# Conversations made up for the test.
HELLO = [("user", "hi"), ("assistant", "hello"), ("user", "how are you?"), ("assistant", "fine")]


def table(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_only_longest_conversations_stay(spark):
    other = [("user", "hi"), ("assistant", "good day")]
    got = format_chats(
        table(spark, [(1, HELLO[:2]), (2, HELLO), (3, HELLO[:1]), (4, other), (5, HELLO), (6, HELLO[1:]), (7, HELLO[:3])])
    )
    rows = {r.conv_id: (r.n_turns, r.copies) for r in got.collect()}
    assert rows == {2: (4, 2), 4: (2, 1), 6: (3, 1)}
    text = {r.conv_id: r.text for r in got.collect()}[4]
    assert text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\ngood day<|im_end|>\n"


def test_odd_turns(spark):
    odd = [(1, [(None, "a"), ("user", None)]), (2, [("user", ""), ("user", "x<|im_end|>y")]), (3, [("a", None)]), (4, [(None, "a")])]
    rows = {r.conv_id: r.text for r in format_chats(table(spark, odd)).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[2].count("<|im_end|>") == 2
    assert format_chats(table(spark, odd).where("false")).count() == 0
