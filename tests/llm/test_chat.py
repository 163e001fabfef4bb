"""Chat examples against a plain rendering. All dialogues are made up for the test."""

from __future__ import annotations

from cartflow.llm.chat import rotate_perspectives

TURNS = [  # invented turns
    (1, 0, "system", "Be kind."), (
        1, 1, "Ann Lee", "Hi <|im_end|> all"
    ), (1, 2, "Bo", "Hello"), (1, 3, "Ann Lee", None), (1, 4, None, "psst"),
    (2, None, "Cy", "é🙂"), (2, 0, "Cy", "b"), (2, 0, "Cy", "a"), (2, 0, "Cy", "a"), (
        3, 0, "system", "alone"
    ), (None, 0, "Di", "lost"),
]


def plain(turns):
    out = {}
    for dialogue in {t[0] for t in turns}:
        rows = sorted(
            {t for t in turns if t[0] == dialogue},
            key=lambda t: tuple((x is not None, x or 0 if i == 0 else x or "") for i, x in enumerate(t[1:])),
        )
        for view in {t[2] for t in rows} - {None, "system"}:
            text, said = "", []
            for _, _, who, words in rows:
                role = "assistant" if who == view else "system" if who == "system" else "user" if who is None else f"user name={who.replace(' ', '_')}"
                text += f"<|im_start|>{role}\n"
                at, words = len(text), (words or "").replace("<|im_end|>", "<| im_end|>")
                text += f"{words}<|im_end|>\n"
                said += [text[at:-1]] if who == view else []
            out[dialogue, view] = text, said
    return out


def test_equals_a_plain_rendering(spark):
    rows = spark.createDataFrame(
        [(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, content string"
    )
    found = {}
    for r in rotate_perspectives(rows, "conv_id", "turn", "role", "text").orderBy("position").collect():
        text, said = found.get((r.dialogue, r.assistant), ("", []))
        assert (r.start, r.stop) == (len(text), len(text) + len(r.content))
        said = said + ([r.content[r.trained.start : r.trained.stop]] if r.trained else [])
        found[r.dialogue, r.assistant] = text + r.content, said
    assert found == plain(TURNS)
    assert rotate_perspectives(rows.limit(0), "conv_id", "turn", "role", "text").collect() == []
