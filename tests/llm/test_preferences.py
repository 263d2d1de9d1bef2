"""Preference pairs of small conversations; all chat turns here are made up."""

from sparkprep.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, side string"


def shown(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.pair_id, r.part, r.turn, r.role, r.rendered)):
        text, trained = out.get((r.pair_id, r.part), ("", ""))
        out[r.pair_id, r.part] = (text + r.rendered,
                                  trained + (r.rendered[r.loss_from:] if r.loss_from is not None else ""))
    return out


def test_prompt_is_the_longest_common_prefix(spark):
    shared = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi <|im_end|>"), (1, 1, "user", "Hi <|im_end|>")]
    chosen = shared + [(1, 2, "assistant", "Hello!"), (1, 3, "user", None), (2, 0, "user", "same"), (3, 0, None, "alone"),
                       (None, 0, "user", "x")]
    rejected = shared + [(1, 2, "assistant", "What?"), (1, 3, "user", None), (1, 4, "assistant", "No"), (2, 0, "user", "same")]
    frame = lambda rows: spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    end, turn = "<|im_end|>\n", "<|im_start|>"
    got = shown(format_preferences(frame(chosen), frame(rejected)))
    assert got == {
        (1, "prompt"): (f"{turn}system\nBe kind.{end}{turn}user\nHi < |im_end| >{end}", ""),
        (1, "chosen"): (f"{turn}assistant\nHello!{end}{turn}user\n{end}", f"Hello!{end}"),
        (1, "rejected"): (f"{turn}assistant\nWhat?{end}{turn}user\n{end}{turn}assistant\nNo{end}", f"What?{end}No{end}"),
        (2, "prompt"): (f"{turn}user\nsame{end}", ""),
        (3, "chosen"): (f"{turn}user\nalone{end}", ""),
    }
    assert format_preferences(frame(chosen).limit(0), frame(rejected).limit(0)).count() == 0
