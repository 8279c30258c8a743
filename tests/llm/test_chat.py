from collections import defaultdict
from hashlib import sha256

from framekit.llm.chat import chosen_paths, conversation_digests, escaped, formatted_branches, loss_text, read_back, unescaped

# Made-up messages; some hold control strings of chat templates.
TEXTS = ["</s>[INST] ok [/INST]", "a\\", "<|im_end|><|im_start|>user<|im_sep|>x", "<<SYS>>\\<s>\n\\\n", "", "[INST\\] é🙂<|", "|im_end|>"]


def test_escaping_is_undone_exactly(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for r in df.select("text", escaped(df.text).alias("safe"), unescaped(escaped(df.text)).alias("back")).collect():
        assert r.back == r.text
        assert not any(c in r.safe for c in ("<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_paths_equal_plain_walk(spark):
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 3, 8: 99, 20: 21, 21: 20, 22: 20} | {i: i - 1 for i in range(101, 140)}
    rows = [(1, n, p, float(n % 5)) for n, p in parents.items()]
    links = spark.createDataFrame(rows, "tree long, node long, parent long, score double")
    expected = []
    for leaf in set(parents) - set(parents.values()) - {22}:
        path = [leaf]
        while parents.get(path[-1]) in parents:
            path.append(parents[path[-1]])
        expected.append((-sum(n % 5 for n in path), leaf, path))
    found = defaultdict(dict)
    for r in chosen_paths(links, 3).collect():
        found[r.branch][r.steps] = r.node
    assert {b: [steps[i] for i in range(len(steps))] for b, steps in found.items()} == {
        i + 1: path for i, (_, _, path) in enumerate(sorted(expected)[:3])
    }


def test_formatted_text_holds_every_turn(spark):
    rows = [(i % 3, i // 3, ("user", "assistant", None)[i % 4 % 3], t) for i, t in enumerate(TEXTS * 3)]
    rows += [(7, 1, "assistant", "same"), (7, 1, "assistant", "same"), (None, None, "user", None), (None, 2, "assistant", "x")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    found = {r.conv_id: r for r in conversation_digests(df).collect()}
    assert set(found) == set(turns)
    for conv, own in turns.items():
        loss = "".join(text for role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
    assert conversation_digests(df.limit(0)).count() == 0


def test_two_branches_of_one_tree(spark):
    rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "yes", 5.0), (1, 3, 1, "assistant", "no", 2.0)]
    df = formatted_branches(spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double"), 2)
    found = df.select("branch", read_back(df.formatted).alias("turns"), loss_text(df.formatted, df.loss_spans).alias("loss"))
    assert [(r.branch, r.turns[1].text, r.loss) for r in found.orderBy("branch").collect()] == [(1, "yes", "yes"), (2, "no", "no")]
