"""Formatted conversations against digests taken from the input rows. All chat turns are made up for the tests."""

import hashlib

import pytest

from merchantlens.llm import chat_format as chat

TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "a < b ### : \\ </turn>\n### assistant: no"), (1, 2, "assistant", "\\### Assistant: </turn> ok"),
         (2, 0, "assistant", "starts wrongly"), (2, 1, "user", None), (3, None, None, "no turn, no role"), (3, 0, "to:ol: \\", "####</turn></turn>"),
         (4, 0, "user", "same"), (4, 0, "user", "same"), (4, 1, "assistant", "\\"), (None, 0, "user", "x"), (5, 0, "user", ""), (5, 1, "assistant", "é\n\n#")]


def expected(turns):
    found = {}
    for conv_id, _, role, text in sorted(turns, key=lambda t: tuple((v is not None, v) for v in t)):
        said, learned = found.setdefault(conv_id, ([], []))
        said.append(f"{role or ''}\n{text or ''}\n")
        if role == "assistant":
            learned.append(text or "")
    sha = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    return {c: (len(said), sha(said), len("".join(learned)), sha(learned)) for c, (said, learned) in found.items()}


@pytest.mark.parametrize("piece_chars", [chat.PIECE_CHARS, 5])
def test_written_text_reads_back(spark, monkeypatch, piece_chars):
    monkeypatch.setattr(chat, "PIECE_CHARS", piece_chars)
    long = [(6, n, "user" if n % 2 == 0 else "assistant", f"{n} " * 3000) for n in range(200)]
    rows = spark.createDataFrame([(*t, "clash") for t in TURNS + long], "conv_id long, turn long, role string, text string, piece string")
    formatted = chat.format_conversations(rows)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert {c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for c, r in got.items()} == expected(TURNS + long)
    assert {c for c, r in got.items() if r.valid} == {1, 5, 6}
    text = "".join(s.text for p in sorted(formatted.where("conv_id = 5").collect(), key=lambda p: p.piece) for s in p.segments)
    assert text == "### user: </turn>\n### assistant: é\n\n#</turn>\n" and got[5].formatted_chars == len(text)


def test_problems_and_empty_input(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    problems = {r.conv_id: r.problem for r in chat.format_conversations(rows).where("last").collect()}
    assert problems[2] == "turn 1: assistant after start" and problems[4] == "turn 2: user after user" and problems[1] is None
    assert chat.conversation_digests(chat.format_conversations(rows.limit(0))).count() == 0


def test_other_templates(spark):
    template = chat.ChatTemplate("<|", "|>", "<end>", frozenset({"bot"}), {None: frozenset({"me"}), "me": frozenset({"bot"}), "bot": frozenset({None})})
    rows = spark.createDataFrame([(1, 0, "me", "<|bot|> <end>"), (1, 1, "bot", "yes")], "conv_id long, turn long, role string, text string")
    got = chat.written_conversation_digests(rows, template).first()
    assert (got.n_turns, got.loss_chars, got.valid) == (2, 3, True)
    with pytest.raises(ValueError):
        chat.ChatTemplate(end="--")
