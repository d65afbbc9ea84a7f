"""Operators on training data against plain-Python versions. All texts, ids and
identifiers here are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ordertrail.llm import chat, chat_template, language_id, language_model, line_templates, mixing, packing, privacy, quality, simhash, vector_search
from ordertrail.llm.text import id_remainder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{k % 977}x{k % 31}" for k in range(30_000))
BOILER = "this notice of the archive office " + " ".join(f"clause{'abcdefgh'[k % 8]}" for k in range(45))
TEXTS = [
    None, "", " \n\t ", "...", "One two three. One two three. One two three.", LONG, LONG, LONG + " tail",
    f"first own line with words\n{BOILER}\nsome other words here", f"second letter starts\n{BOILER}\nand it goes on so", f"third\n{BOILER}\nlast of them",
    "Write to ana.b@mail.example.com or b@c.d_e@f.g +1 (523) 555-1055 now", "cards 4111 1111 1111 1111 and 4111-1111-1111-1112 at 10.0.0.256 10.20.30.40.50",
    "das ist der kleine hund und die katze " * 5, "this is the small dog and the other cat " * 5, "le petit chien est dans la maison " * 5,
    "# | * & " * 30, "Ünï ßcödé 中文 text é" * 3, "tie", "tie", "x" * 50_000 + "@" + "1" * 50_000,
]
LANGS = ["en", None, "de", "fr"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, LANGS[k % 4], [None, "a", "b"][k % 3], 7) for k, t in enumerate(TEXTS)]
    rows.append(rows[4])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_identifiers_match_plain_patterns(docs):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0 if kind == "card" else True
        return {"email": True, "ip": all(int(p) < 256 for p in match.split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    got = by_id(privacy.personal_data_report(docs))
    for k, text in enumerate(TEXTS):
        if k == 20:  # the plain pattern takes minutes on this one; it holds no valid identifier
            assert got[k].spans == ""
            continue
        spans = sorted((m.start(), n, m.end()) for n, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if valid(kind, m.group()))
        counts = Counter(n for _, n, _ in spans)
        assert (got[k].n_email, got[k].n_ip, got[k].n_card, got[k].n_phone) == tuple(counts[n] for n in range(4))
        want = ",".join(f"{[*patterns][n]}:{a}:{b}" for a, n, b in spans)
        assert got[k].base_sha256 == hashlib.sha256(want.encode()).hexdigest()


def test_words_that_reveal_an_identifier_are_removed(spark):
    rows = [(k, f"report {k} from a{k} zorblax b{k} at z@mail.example.com about b{k}") for k in range(6)] + [(9, "Zorblax called"), (10, "a report from nobody about it")]
    rows += [(k, f"a report from someone about weather {k}") for k in range(20, 60)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    text = by_id(privacy.sanitise(found))
    assert "zorblax" not in text[0].text and "[email]" in text[0].text
    assert text[9].text == "[term] called" and text[10].text == rows[7][1]


def test_a_name_seen_with_one_identifier_is_generalised(spark):
    filler = "we write about the weather of the week " * 10
    rows = [(1, f"{filler} call Quimby on +1 (523) 555-1055 {filler}"), *((k, filler + "call on") for k in range(10, 20))]
    text = by_id(privacy.sanitise(privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))))
    assert text[1].text == f"{filler} call [term] on [phone] {filler}" and text[10].text == rows[1][1]


def test_each_kind_of_identifier_is_counted_alone(spark):
    rows = [(1, "call +1 (523) 555-1055 now"), (2, "a@mail.example.com at 10.0.0.1 or b@mail.example.com"), (3, "4111 1111 1111 1111")]
    got = by_id(privacy.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(got.items())] == [(0, 0, 0, 1), (2, 1, 0, 0), (0, 0, 1, 0)]


def test_names_are_told_from_other_rare_words(spark):
    names = ["Quimbor", "Zelwick", "Ordalen", "Famwell", "Tibrook"]

    def text(k):  # full of words that no other document has
        words = [f"word{chr(97 + i % 26)}{k}x{i}" for i in range(300 if k else 400_000)]
        return " ".join([*words[:150], f"we met {names[k % 5]} again, reach a{k}@mail.example.com or", *words[150:]])

    rows = [(k, text(k)) for k in range(5)] + [(k, "we met again, reach or call") for k in range(5, 15)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "spans").collect()
    assert {r.doc_id: [s.value for s in r.spans if s.kind == 4] for r in found} == {k: names[k : k + 1] for k in range(15)}


def test_names_count_anywhere_in_the_document(spark):
    filler = "we write about the weather of the week " * 10
    rows = [(k, f"Zorblax z@mail.example.com {filler}") for k in range(3)] + [(k, f"{filler} letter {k} q@mail.example.com Quimby") for k in range(3, 7)]
    rows += [(k, f"Wexley, {k} {filler} w@mail.example.com") for k in range(7, 11)] + [(k, filler + "letter") for k in range(20, 30)]
    text = by_id(privacy.sanitise(privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))))
    assert not any(name in text[k].text for k in range(11) for name in ("Zorblax", "Quimby", "Wexley"))
    assert all(filler in text[k].text for k in text)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(rng.normal(0, 0.3, (300, 20)).round(2))]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 20), (303, [float("inf")] * 20), (304, rows[5][1]), (305, rows[5][1]), (350, [1e17] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.nearest_embeddings(df).collect()))
    good = {k: [math.floor(256 * x) for x in v] for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (k for k in good if k % 50 == 0):
        best = sorted((-min(max(sum(a * b for a, b in zip(good[q], v)), -(1 << 63)), (1 << 63) - 1), k) for k, v in good.items() if k != q)[:5]
        want += [(q, rank + 1, k, -s) for rank, (s, k) in enumerate(best)]
    assert got == sorted(want)


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "a\\### x </turn>\n"), (1, 1, "assistant", "####\\ <</turn></turn>"), (1, 1, "assistant", "####\\ <</turn></turn>"), (2, 0, None, None), (2, None, "sys\ntem", "é" * 10)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    learned = rows[1][3] * 2
    assert got[1].n_turns == 3 and got[1].loss_chars == len(learned) and got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in rows[:3]).encode()).hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(("sys\ntem\n" + "é" * 10 + "\n\n\n").encode()).hexdigest()


def test_template_language():
    render = chat_template.compile_template("{{ 'a' + 1 | upper }}{% if 1 == 2 %}no{% else %}{% for m in ms %}[{{ m.x | trim }}{{ m.y.z }}]{% endfor %}{% endif %}")
    assert "".join(t for t, _ in render({"ms": [{"x": " b "}, {"x": None}]})) == "a1[b][]"
    assert chat_template.parse("{{ 'a' + 'b' }}c{% if not 0 %}d{% endif %}")[0] == ("write", ("constant", "abc"))
    for bad in ("{% for x %}{% endfor %}", "{{ a b }}", "{% if a %}", "{{ a | open }}", "{% include x %}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(bad)
    assert "".join(t for t, _ in chat_template.compile_template("{{ m.__class__ }}")({"m": "x"})) == ""


def test_quality_counts_match_plain_python(docs):
    got = by_id(quality.judge_quality(docs))
    for k, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {p for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for p in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert tuple(got[k])[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert got[k].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_junk_does_not_widen_the_limits_of_its_source(spark):
    def text(k, symbols):  # made-up words, some of them symbols only
        return " ".join("#" if i < symbols else f"word{k}x{i}" for i in range(0, 80))

    rows = [(k, text(k, 0), "en", "clean") for k in range(400)] + [(k, text(k, 40 if k % 5 == 0 else k % 3), "en", "dirty") for k in range(400, 800)]
    rows += [(k, text(k, 12 + k % 9), "en", "code") for k in range(800, 1000)]
    got = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), most_repeated=0.9))
    assert all(got[k].kept == (k % 5 > 0 or source != "dirty") for k, _, _, source in rows)


@pytest.mark.parametrize("block_bytes, fanout", [(language_model.BLOCK_BYTES, language_model.FANOUT), (60_000, 3), (60_000, 40)])
def test_scores_equal_a_plain_backoff_model(docs, block_bytes, fanout):
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    got = by_id(language_model.score_documents(docs, held_out, block_bytes, fanout))
    all_texts = [*enumerate(TEXTS), (4, TEXTS[4])]
    tokens = {k: [*(t or "").encode().lower().split(), None] for k, t in all_texts}
    training = [k for k, _ in all_texts if zlib.crc32(str(k).encode()) % 7 != 2]
    single, pairs, triples = Counter(), Counter(), Counter()
    for k in training:
        single.update(tokens[k])
        pairs.update(zip([None, *tokens[k]], tokens[k]))
        triples.update(zip([None, *tokens[k]], tokens[k], tokens[k][1:]))
    total, smooth = sum(single.values()), language_model.SMOOTHING
    for k, own in tokens.items():
        p = [(single[t] + 1) / (total + len(single) + 1) for t in own]
        assert got[k].held_out == (zlib.crc32(str(k).encode()) % 7 == 2) and got[k].train_tokens == total
        assert got[k].n_tokens == len(own) and got[k].n_known == sum(single[t] > 0 for t in own)
        assert got[k].base_score == pytest.approx(sum(map(math.log10, p)), abs=1e-6)
        p = [(pairs[h, t] + smooth[2] * q) / (single[h] + smooth[2]) for h, t, q in zip([None, *own], own, p)]
        p[1:] = [(triples[g, h, t] + smooth[3] * q) / (pairs[g, h] + smooth[3]) for g, h, t, q in zip([None, *own], own, own[1:], p[1:])]
        assert got[k].score == pytest.approx(sum(map(math.log10, p)), abs=1e-6)


def test_blocks_ask_for_the_same_keys_in_any_order_of_texts():
    texts = ["one two three", "", None, "four two", "two three one"]
    first, second = (language_model.Block.of(pa.chunked_array([t]), np.zeros(5, bool)).sequences() for t in (texts, texts[::-1]))
    assert all(np.array_equal(first[n][0], second[n][0]) for n in language_model.ORDERS)


def test_counts_travel_in_few_messages():
    for nodes, most in [(1, 256), (5, 256), (256, 256), (257, 256), (6_000_000, 256), (7, 2)]:
        route = language_model.Route.between(nodes, most)
        assert nodes <= route.fanout**route.hops <= 2 * nodes and route.fanout <= most


def test_packing_is_gapless_and_exact(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed_documents(docs, path).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    tokenizer = packing.Tokenizer.from_file(path)
    for text in ("TARİHİ. İZMİR, Gİ! İ.", "ΟΔΟΣ. Straße, ǅ."):
        assert packing.WordTokenizer(tokenizer.to_str()).encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    for k, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = {r.piece: r for r in rows if r.doc_id == k}
        assert sum(r.length for r in own.values()) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own.values())


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_best_fit_decreasing(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 400)
    rooms = []
    for x in sorted(map(int, lengths), reverse=True):
        fitting = [(r, k) for k, r in enumerate(rooms) if r >= x]
        if fitting:
            rooms[min(fitting)[1]] -= x
        else:
            rooms.append(100 - x)
    used = set()
    for _, start, end, each, first, _ in packing.plan_slots(dict(Counter(map(int, lengths))), 100):
        used |= {first + k // each for k in range(end - start)}
    assert len(used) == len(rooms)


def test_recurring_lines_stay_in_the_first_document(docs):
    got = by_id(line_templates.drop_recurring_lines(docs.withColumnRenamed("size", "n_lines")))
    assert got[8].text == TEXTS[8] and got[9].text == "second letter starts\nand it goes on so" and got[10].text == "third\nlast of them"
    assert all(got[k].text == TEXTS[k] for k in range(len(TEXTS)) if k not in (9, 10))


def test_rows_of_numbers_are_not_templates(spark):
    rows = [(k, f"table {'abcdefghij'[k % 10] * (k + 1)}\n" + " ".join(str(k * 100 + i) for i in range(45)) + f"\n{k} {k + 1} {k + 2}\n2024-01-{k}") for k in range(60)]
    got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(got[k].text == text for k, text in rows)


def test_pages_that_differ_in_numbers_are_documents_of_their_own(spark):
    page = "daily report of the northern harbour office\nships that came in: {0}\nships that left the harbour: {1}"
    rows = [(k, page.format(k, 2 * k)) for k in range(30)] + [(k, f"a copy of one text\n{BOILER}" + " \n" * (k % 2)) for k in range(50, 60)]
    got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0].text == rows[0][1] and all(got[k].text == "" for k in range(1, 30))
    assert all(got[k].text == text for k, text in rows[30:])


def test_short_lines_stay_in_a_corpus_of_any_size(spark):
    code = "int f{0}(int v{1}) {{\n  if (v) {{\n    return v;\n  }}\n  return {1}(v);\n}}"
    rows = [(k, code.format(k, "abcdefghij"[k % 10] * (k // 10 + 1))) for k in range(60)] + [(k, f"essay on {'abcdefghij'[k % 10] * (k // 9)}\nReferences") for k in range(60, 120)]
    rows += [(k, f"own start {'abcdefghij'[k % 10] * (k // 12)}\n{BOILER}\nits own end") for k in range(120, 130)]
    for more in (0, 10_000):
        given = rows + [(k, f"x{'abcdefghij'[k % 10]}y{k}\n}}\nReferences") for k in range(1000, 1000 + more)]
        got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(given, "doc_id long, text string")))
        assert all(got[k].text == text for k, text in rows[:121]) and all(BOILER not in got[k].text and got[k].n_dropped == 1 for k in range(121, 130))


def test_recurring_passages_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    lines = [" ".join(f"{a}{b}" for a, b in zip("abcdefghijklmnopqrs"[k:] + "abc", "tuvwxyz" * 3))[: 3 * (2 + k % 6)].strip() for k in range(9)]
    rows = [(k, "\n".join(lines[i] if i < 9 else "" for i in rng.integers(0, 10, 9))) for k in range(80)]

    def passages(text):
        own = text.split("\n")
        for start, line in enumerate(own):
            tokens, used = [], []
            for k in range(start, min(start + 15, len(own))):
                if line and own[k] and len(tokens) < 15:
                    tokens += own[k].split()
                    used.append((k, own[k]))
            if len(line.split()) >= 5:  # a sentence of its own
                yield (line,), len(line.split()), range(start, start + 1)
            if len(tokens) >= 15:
                yield tuple(x for _, x in used), len(tokens), range(start, used[-1][0] + 1)

    found = defaultdict(set)
    for k, text in rows:
        for key, size, _ in passages(text):
            found[key, size].add((k, tuple(x for x in text.split("\n") if x)))
    want = {}
    for k, text in rows:
        lost = set()
        for key, size, covered in passages(text):
            holders = found[key, size]
            if size * (len({c for _, c in holders}) - 1) >= 40 and k != min(holders)[0]:
                lost |= set(covered)
        want[k] = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in lost)
    got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    short = {k: r.text for k, r in got.items()}
    assert short == want and sum(want[k] != text for k, text in rows) > 5


def test_near_duplicates_equal_brute_force(docs):
    def slow(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {k: slow(t) for k, t in enumerate(TEXTS)}
    group = {k: k for k in marks}
    for _ in marks:
        group = {a: min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2) for a in marks}
    got = by_id(simhash.near_duplicates(docs))
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {k: (f"{m:016x}", group[k]) for k, m in marks.items()}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    got = {r.id: r.component for r in simhash.components(links).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("crowd", [1, 4, 1000])
def test_crowded_fingerprints_link_like_others(spark, crowd):
    rng = np.random.default_rng(5)
    marks = {0, (1 << 64) - 1}
    for base in (0x0123456789ABCDEF, 0xFEDCBA9876543210):
        for _ in range(120):
            marks.add(base ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
    points = list(enumerate(sorted(marks)))
    group = {k: k for k, _ in points}
    for _ in points:
        new = {a: min(group[b] for b, y in points if (x ^ y).bit_count() <= 2) for a, x in points}
        if new == group:
            break
        group = new
    signed = {k: m - (1 << 64) if m >> 63 else m for k, m in points}
    df = spark.createDataFrame([(m,) for m in signed.values()], "fp long")
    got = {r.id: r.component for r in simhash.components(simhash.close_pairs(df, crowd)).collect()}
    smallest = {g: min(signed[k] for k in group if group[k] == g) for g in group.values()}
    assert {k: got.get(m, m) for k, m in signed.items()} == {k: smallest[g] for k, g in group.items()} and len(smallest) > 3


def test_rows_that_share_an_id_are_grouped_by_their_own_text(spark):
    texts = {n: " ".join(f"{n}{k}" for k in range(60)) for n in "abc"}
    rows = [(3, texts["a"]), (5, texts["a"]), (5, texts["b"]), (5, texts["b"]), (8, texts["b"]), (None, texts["c"]), (9, texts["c"]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert got == Counter([(3, 3), (5, 3), (5, 5), (5, 5), (8, 5), (None, 9), (9, 9), (None, None)])
    assert Counter(map(tuple, simhash.one_of_each_group(df).collect())) == Counter([(3, texts["a"]), (5, texts["b"]), (9, texts["c"]), (None, None)])


def test_water_filling_and_sampling(spark):
    rows = [(k, "abc"[k % 3] if k % 10 else None, 1 + k % 40) for k in range(3000)] + [(9000, "tiny", 5), (9001, "void", 0)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    names = [*sorted(s for s in sizes if s), None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if 3 * sizes[s] <= level * weight[s]}
        target |= {s: 3.0 * sizes[s] for s in full} if full else {s: level * weight[s] for s in free}
        left -= sum(3 * sizes[s] for s in full)
        free = free - full if full else set()
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.repeats <= 3
        taken[r.source] += r.size * r.repeats
    assert all(abs(taken[s] - target[s]) <= 40 for s in names)


def test_language_of_held_out_texts(spark, sf001):
    from ordertrail.llm import jobs

    docs = jobs.documents(spark, sf001)
    got = jobs.languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in got) > 0.98 * len(got)


def test_rare_languages_are_learned_from_a_large_corpus(spark):
    rows = [(f"{TEXTS[14]} {k}", "en") for k in range(3000)] + [(f"{TEXTS[15]} {k}", "fr") for k in range(3)] + [(TEXTS[13], "de")] * 500
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert model.languages == ["de", "en", "fr"] and np.exp(model.log_prior) == pytest.approx(np.array([500, 3000, 3]) / 3503)
    assert model.predict(["le chien est dans la maison"])[0] == ["fr"]


def test_language_of_odd_texts(docs):
    got = by_id(language_id.document_languages(docs))
    assert all(got[k].lang_pred == "und" and got[k].score == 0 for k in (0, 1, 2, 3, 16))
    assert 0 < got[14].score <= 1
    model = language_id.LanguageModel(["en"], np.zeros((1, 8)), np.zeros(1), 3)
    assert model.predict(["½ ②", "½ é", "中"])[0] == ["und", "en", "en"]


def test_language_stage_judges_each_row_by_its_own_text(spark, docs):
    import corpus_pipeline

    rows = [(1, TEXTS[14], None, "x"), (1, None, "en", "x"), (2, "...", "en", "x"), (2, TEXTS[15], "de", "x"), (None, TEXTS[14], "en", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string").union(docs.selectExpr("doc_id + 100", "text", "lang", "'x'"))
    got = [tuple(r) for r in corpus_pipeline.known_languages(spark, df, "").where("doc_id IS NULL OR doc_id < 100").collect()]
    assert sorted(r[:2] for r in got if r[0]) == [(1, TEXTS[14]), (2, TEXTS[15])] and rows[4] in got
    assert all(r[2] and r[3] == "x" for r in got)


def test_unlabelled_documents_pass_the_language_stage(spark):
    import corpus_pipeline

    rows = [(1, TEXTS[14], None), (2, TEXTS[13], None), (3, "12 ...", None), (4, None, None)]
    got = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == rows[:2]


def test_languages_found_in_texts_are_mixed_apart(spark):
    import corpus_pipeline

    # Made-up labels: one English text is called French. By weight alone source "a" would displace source "b".
    rows = [(k, TEXTS[15], "fr", "a") for k in range(20)] + [(k, TEXTS[14], "fr" if k == 20 else "en", "b") for k in range(20, 40)]
    found = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    got = corpus_pipeline.mixed_sources(spark, found, "").collect()
    assert sorted(map(tuple, got)) == [(k, text, "fr" if k < 20 else "en", source) for k, text, _, source in rows]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for run in (privacy.personal_data_report, quality.judge_quality, language_model.scored_documents, line_templates.drop_recurring_lines, simhash.one_of_each_group,
                mixing.mixed_documents, mixing.repeat_by_mix, language_id.document_languages, lambda d: packing.packed_documents(d, path)):
        assert run(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_embeddings(vectors).count() == 0


def test_pipeline_keeps_odd_and_extra_columns(spark, docs):
    import corpus_pipeline

    given = docs.withColumnRenamed("size", "n_chars").selectExpr("*", "1 AS kept", "2 AS component_id", "doc_id AS _key", "3 AS _mix_key", "4 AS _mix_copy", "5 AS row", "6 AS _dropped").where("doc_id <> 5")
    out = given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, "")
        assert out.columns == given.columns
    assert out.count() > 0
