"""Chat examples read back to the conversations they came from."""

import hashlib

from quarry.llm.chat import conversation_digests, reply_examples

# Made-up turns whose texts hold the template's own marks.
TURNS = [
    (1, 0, "system", "be <|end|> brief"), (1, 1, "user", r"a <\|turn|> <|text|>\ <"), (1, 2, "assistant", "<|turn|>user<|text|>x<|end|>"),
    (1, 3, "user", None), (1, 4, "assistant", "<"), (1, 5, "user", "last\n"),
    (2, 0, "user", "no reply"), (3, 0, "assistant", ""), (3, 0, "assistant", ""),
]


def test_examples_hold_all_turns_and_train_each_reply_once(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    examples = reply_examples(turns)
    assert sorted((r.conv_id, r.turns, r.loss_chars > 0) for r in examples.collect()) == [
        (1, 3, True), (1, 5, True), (1, 6, False), (2, 1, False), (3, 1, False), (3, 2, False)]
    got = {r.conv_id: r for r in conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        own = [(role, text or "") for c, _, role, text in TURNS if c == conv]
        reply = "".join(text for role, text in own if role == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(reply))
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(reply.encode()).hexdigest()
    assert reply_examples(turns.limit(0)).count() == 0
