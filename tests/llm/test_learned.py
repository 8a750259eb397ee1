"""Learned scores on held-out rows, and repeated passages.  All texts are made up."""

import random

from tellerflow.llm import masked_lm, passages, quality, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "an") for b in ("den", "ra", "so", "ful", "ti", "e")]


def text(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_quality_and_toxicity_on_held_out_rows(spark):
    draw, docs, labels = random.Random(4), [], []
    for i in range(600):
        body = text(draw, draw.randint(20, 60))
        bad, rude = i % 6 == 0, i % 5 == 0
        if rude:
            body += f" you {draw.choice(['blorgen', 'blorgful'])} " + text(draw, 5)
        docs.append((i, body.replace(" ", "%% ") if bad else body, "x"))
        labels.append((i, int(not bad), int(rude)))
    docs += [(None, None, None), (600, "", None)]
    d = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {i: (q, t) for i, q, t in labels}
    for scored, at in ((quality.score_quality(d, known), 0), (toxicity.score_toxicity(d, known), 1)):
        rows = scored.collect()
        assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out and r.doc_id in truth]
        right = sum(r.predicted == truth[r.doc_id][at] for r in held)
        assert right >= 0.9 * len(held)


def test_language_model_prefers_text_in_its_usual_order(spark):
    draw = random.Random(6)
    start = [draw.randrange(30) for _ in range(300)]
    docs = [(i, " ".join(WORDS[(s + k) % 30] for k in range(80))) for i, s in enumerate(start)]
    docs += [(1000 + i, text(draw, 80)) for i in range(10)] + [(2000, None), (2000, " "), (None, "ka")]
    rows = {r.doc_id: r for r in masked_lm.score_fluency(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    usual = sum(rows[i].per_word for i in range(10)) / 10
    assert usual > sum(rows[1000 + i].per_word for i in range(10)) / 10
    assert rows[2000].n_words == 0 and rows[2000].per_word is None and len(rows) == len(docs) - 1
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert masked_lm.score_fluency(empty).count() == 0


def test_random_strings_score_below_prose_of_rare_words(spark):
    draw = random.Random(12)
    # More words than the vocabulary holds, so that most are rare, and junk strings beside them.
    many = [a + b + c for a in WORDS for b in WORDS for c in WORDS[:8]]
    docs = [(i, " ".join(draw.choice(many) for _ in range(100))) for i in range(400)]
    junk = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12))
    docs += [(1000 + i, " ".join(junk() for _ in range(100))) for i in range(5)]
    rows = {r.doc_id: r.per_word for r in masked_lm.score_fluency(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert max(rows[1000 + i] for i in range(5)) < min(rows[i] for i in range(400))


def test_network_learns_what_its_likelihood_says():
    ids = masked_lm.np.random.RandomState(1).randint(0, 4096, 500).astype("int32")
    ids, context = masked_lm.in_context([ids])
    network = masked_lm.Network()
    every = masked_lm.np.arange(4096, dtype="int32")
    same = masked_lm.np.repeat(context[:, :1], 4096, axis=1)
    assert abs(masked_lm.np.exp(network.log_chances(every, same)).sum() - 1) < 1e-3
    first = network.learn(ids, context, 1.0)
    assert network.log_chances(ids, context).sum() > first


def test_step_of_learning_equals_one_taken_word_by_word():
    np = masked_lm.np
    ids = np.random.RandomState(2).choice([0, 1, 63, 64, 700, 4095], 200).astype("int32")
    ids, context = masked_lm.in_context([ids[:90], ids[90:]])
    network, start = masked_lm.Network(), masked_lm.Network()
    near, nodes = np.zeros(start.near.shape), np.zeros(start.nodes.shape)
    seen, beside, total = np.zeros(len(nodes)), np.zeros(near.shape[:2]), 0.0
    for word, around in zip(ids, context.T):
        h = np.append(np.tanh(sum(start.near[k][c] for k, c in enumerate(around))), 1)
        back = np.zeros(len(h))
        for level in range(masked_lm.DEPTH):
            node = (word + masked_lm.WORDS) >> (masked_lm.DEPTH - level)
            side = 1 - 2 * (word >> (masked_lm.DEPTH - 1 - level) & 1)
            right = 1 / (1 + np.exp(-side * (h @ start.nodes[node])))
            total += np.log(right)
            nodes[node] += side * (1 - right) * h
            back += side * (1 - right) * start.nodes[node]
            seen[node] += 1
        for k, c in enumerate(around):
            near[k, c] += (back * (1 - h ** 2))[:-1]
            beside[k, c] += 1
    assert abs(start.log_chances(ids, context).sum() - total) < 0.01
    assert abs(network.learn(ids, context, 0.5) - total) < 0.01
    assert np.allclose(network.nodes, start.nodes + 0.5 * nodes / np.maximum(16, seen)[:, None], atol=1e-5)
    assert np.allclose(network.near, start.near + 0.5 * near / np.maximum(8, beside)[..., None], atol=1e-5)


def test_texts_are_turned_into_numbers_once(spark):
    words = [f"w{i:04}" for i in range(masked_lm.WORDS - masked_lm.TAIL)]
    docs = [(1, " ".join(words * 2)), (2, "W0003 zz w0001"), (3, None), (None, "zz")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = {r.doc_id: r for r in masked_lm.encoded(df, masked_lm.build_vocabulary(df)).collect()}
    ids = masked_lm.np.frombuffer(rows[2].ids, dtype="uint16")
    assert ids[::2].tolist() == [1, 0] and ids[1] >= masked_lm.WORDS - masked_lm.TAIL
    assert rows[1].spelling == 0 and rows[2].spelling == rows[None].spelling < 0
    assert len(rows[1].ids) == 4 * len(words) and rows[3].ids == b"" and rows[3].spelling == 0


def test_passages_are_found_where_they_stand(spark):
    draw = random.Random(8)
    fresh = lambda n: " ".join(f"w{draw.getrandbits(40)}" for _ in range(n))
    shared = fresh(60)
    docs = [(i, f"{fresh(30 + i)} {shared} {fresh(20)}") for i in range(6)]
    docs += [(10 + i, fresh(100)) for i in range(6)] + [(20, docs[0][1]), (21, None), (21, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = {r.doc_id: r for r in passages.repeated_passages(df).collect()}
    assert set(rows) == {0, 1, 2, 3, 4, 5, 20} and {r.group_id for r in rows.values()} == {0}
    assert [tuple(p) for p in rows[3].passages] == [(33, 93)]
    assert [tuple(p) for p in rows[20].passages] == [(0, 110)]
    assert passages.repeated_passages(df.limit(0)).count() == 0


def test_passages_survive_repeated_phrases_and_bunched_edits(spark):
    draw = random.Random(9)
    fresh = lambda n: [f"w{draw.getrandbits(40)}" for _ in range(n)]
    shared, edited = fresh(80), fresh(95)
    # Both texts also hold words 38 to 45 of the passage, far ahead of it.
    docs = [shared[38:46] + fresh(n) + shared + fresh(10) for n in (40, 60)]
    docs += [fresh(5) + edited, edited[:44] + fresh(6) + edited[50:] + fresh(9)]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)],
                               "doc_id long, text string")
    rows = {r.doc_id: [tuple(p) for p in r.passages] for r in passages.repeated_passages(df).collect()}
    assert rows == {0: [(48, 128)], 1: [(68, 148)], 2: [(5, 100)], 3: [(0, 95)]}


def test_passages_just_at_the_similarity_are_found(spark):
    draw = random.Random(10)
    fresh = lambda n: [f"w{draw.getrandbits(40)}" for _ in range(n)]
    docs = []
    for _ in range(100):  # one changed word in 50 leaves a similarity of 0.804
        one = fresh(50)
        docs += [one, one[:25] + fresh(1) + one[26:]]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)],
                               "doc_id long, text string")
    assert passages.repeated_passages(df).count() == 200
