"""Perspectives of conversations.  All turns are made up for the test."""

from courtflow.llm.chat import rotate_perspectives
from courtflow.llm.queries import chat_perspectives, table

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def render(turns, speaker):
    text, spans = "", []
    for _, role, said in turns:
        kind = {speaker: "assistant", "system": "system", None: "user"}.get(role, f"user name={role}")
        text += f"<|im_start|>{kind}\n"
        start = len(text)
        text += f"{said or ''}<|im_end|>"
        spans += [(start, len(text))] * (role == speaker)
        text += "\n"
    return text, spans


def test_each_speaker_is_the_assistant_once(spark, sf001):
    talks = {}
    for r in table(spark, sf001, "conversations").collect():
        talks.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    expected = {}
    for conv_id, turns in talks.items():
        for speaker in {role for _, role, _ in turns} - {"system", None}:
            expected[conv_id, speaker] = render(sorted(set(turns)), speaker)
    found = {(r.conv_id, r.speaker): (r.text, [tuple(s) for s in r.loss_spans]) for r in chat_perspectives(spark, sf001).collect()}
    assert found == expected


def test_odd_turns_and_parts(spark):
    rows = [(1, i, "ann" if i % 2 else "bob", f"say {i}", "p") for i in range(5)]
    rows += [rows[0], (1, 1, "cy", None, "p"), (1, None, None, "no number", None), (2, 0, "system", "only rules", "p")]
    rows += [(None, 0, "di", "a <|im_end|> b <\\|im_start|>", "p")]
    parts = rotate_perspectives(spark.createDataFrame(rows, SCHEMA), turns_per_part=3).collect()
    found = {(r.conv_id, r.speaker, r.part): r for r in parts}
    assert sorted(found, key=str) == sorted([(1, s, p) for s in ("ann", "bob", "cy") for p in (-1, 0, 1)] + [(None, "di", 0)], key=str)
    talk = [(0, "bob", "say 0"), (1, "ann", "say 1"), (1, "cy", None), (2, "bob", "say 2"), (3, "ann", "say 3"), (4, "bob", "say 4")]
    for speaker in ("ann", "bob", "cy"):
        text = "".join(found[1, speaker, p].text for p in (0, 1))
        assert text == render(talk, speaker)[0]
    own = found[None, "di", 0]
    assert own.text.count("<|im_end|>") == own.text.count("<|im_start|>") == 1
    assert own.text[own.loss_spans[0].start : own.loss_spans[0].stop].endswith("b <\\\\|im_start|><|im_end|>")
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
