"""Text operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tokenizers import Tokenizer

from marketpulse.llm import decontaminate, language, licenses, line_dedup, quality, queries, shingle_join, token_files
from marketpulse.llm.wavelet import WaveletMatrix
from marketpulse.session import run_dir

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i * i % 397] for i in range(3_000))
#: Made-up documents: null, empty, blank, copies, near copies, repeated rows, and a very long text.
TEXTS = [
    None, "", " \n\t ", "one two", "One TWO", " ".join(WORDS[:60]), " ".join(WORDS[:60]).upper(),
    " ".join(WORDS[:59] + ["other"]), " ".join(WORDS[1:60]), " ".join(WORDS[100:130] + WORDS[:30]), "a b c d e f g h " * 9,
    "line one is here again\nline one is here again\n\nelse", LONG, LONG + " end", "é ñ ß 12 #*$", "  a   b  c ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, size int")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_match_plain_counting(docs):
    for row in quality.quality_report(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = words_of(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if words_of(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


#: The opening of the Universal Declaration of Human Rights, as clean text of several scripts.
CLEAN = {
    "zh": """鉴于对人类家庭所有成员的固有尊严及其平等的和不移的权利的承认,乃是世界自由、正义与和平的基础,
鉴于对人权的无视和侮蔑已发展为野蛮暴行,这些暴行玷污了人类的良心,
而一个人人享有言论和信仰自由并免予恐惧和匮乏的世界的来临,已被宣布为普通人民的最高愿望,
鉴于为使人类不致迫不得已铤而走险对暴政和压迫进行反叛,有必要使人权受法治的保护,
鉴于有必要促进各国间友好关系的发展,
鉴于各联合国国家的人民已在联合国宪章中重申他们对基本人权、人格尊严和价值以及男女平等权利的信念,
并决心促成较大自由中的社会进步和生活水平的改善,
鉴于各会员国业已誓愿同联合国合作以促进对人权和基本自由的普遍尊重和遵行,
鉴于对这些权利和自由的普遍了解对于这个誓愿的充分实现具有很大的重要性,
因此现在,大会,发布这一世界人权宣言,作为所有人民和所有国家努力实现的共同标准,
以期每一个人和社会机构经常铭念本宣言,努力通过教诲和教育促进对权利和自由的尊重,
并通过国家的和国际的渐进措施,使这些权利和自由在各会员国本身人民及在其管辖下领土的人民中得到普遍和有效的承认和遵行。
第一条 人人生而自由,在尊严和权利上一律平等。
他们赋有理性和良心,并应以兄弟关系的精神相对待。
第二条 人人有资格享有本宣言所载的一切权利和自由,
不分种族、肤色、性别、语言、宗教、政治或其他见解、国籍或社会出身、财产、出生或其他身分等任何区别。
第三条 人人有权享有生命、自由和人身安全。""",
    "ru": """Принимая во внимание, что признание достоинства, присущего всем членам человеческой семьи, и равных и
неотъемлемых прав их является основой свободы, справедливости и всеобщего мира; и принимая во внимание, что
пренебрежение и презрение к правам человека привели к варварским актам, которые возмущают совесть человечества, и что
создание такого мира, в котором люди будут иметь свободу слова и убеждений и будут свободны от страха и нужды,
провозглашено как высокое стремление людей; и принимая во внимание, что необходимо, чтобы права человека охранялись
властью закона в целях обеспечения того, чтобы человек не был вынужден прибегать, в качестве последнего средства, к
восстанию против тирании и угнетения; и принимая во внимание, что необходимо содействовать развитию дружественных
отношений между народами. Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом
и совестью и должны поступать в отношении друг друга в духе братства.""",
    "en": """Whereas recognition of the inherent dignity and of the equal and inalienable rights of all members of the
human family is the foundation of freedom, justice and peace in the world, whereas disregard and contempt for human
rights have resulted in barbarous acts which have outraged the conscience of mankind, and the advent of a world in which
human beings shall enjoy freedom of speech and belief and freedom from fear and want has been proclaimed as the highest
aspiration of the common people, whereas it is essential, if man is not to be compelled to have recourse, as a last
resort, to rebellion against tyranny and oppression, that human rights should be protected by the rule of law, whereas
it is essential to promote the development of friendly relations between nations. All human beings are born free and
equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit
of brotherhood. Everyone is entitled to all the rights and freedoms set forth in this Declaration, without distinction of
any kind, such as race, colour, sex, language, religion, political or other opinion, national or social origin, property,
birth or other status. Everyone has the right to life, liberty and security of person. No one shall be held in slavery or
servitude; slavery and the slave trade shall be prohibited in all their forms.""",
}


def test_quality_rejects_noise_and_keeps_clean_text_of_several_scripts():
    """The noise is random bytes as wrapped base64 and random printable ASCII, made for the test."""
    rng = np.random.default_rng(1)
    sizes = (1_800, 2_500, 4_000, 5_000, 20_000)
    noise = [base64.encodebytes(rng.bytes(n)).decode()[:n] for n in sizes]
    noise += [" ".join("".join(map(chr, rng.integers(33, 127, 60))) for _ in range(n // 60)) for n in sizes]
    found = quality.measure(pa.array(noise))
    assert not found["base_failed"].any() and not found["kept"].any()
    assert quality.measure(pa.array([*CLEAN.values(), "\n".join(CLEAN.values())]))["kept"].all()


def test_quality_finds_a_bad_part_wherever_it_stands():
    """The words, the numbered spam and the random bytes are made up."""
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(1_500)]
    clean = " ".join(words[int(1_500 * x**3)] for x in rng.random(4_000))
    spam = "\n".join(f"cheap pills today {i}" for i in range(1_000))[:3_800]
    noise = base64.encodebytes(rng.bytes(4_000)).decode()[:3_800]
    assert quality.measure(pa.array([clean[:4_200], clean[:12_000]]))["kept"].all()
    mixed = [clean[:at] + bad + clean[at:size] for bad in (spam, noise) for size in (4_200, 12_000) for at in (0, 1_500, size // 2, size)]
    found = quality.measure(pa.array(mixed))
    assert not found["base_failed"].any() and not found["kept"].any()


def test_quality_filter_keeps_all_columns(docs):
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality.quality_report(docs).where("kept").collect()}


def shingles(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_similarity_join_finds_every_component(docs):
    sets = [shingles(t) for t in TEXTS]
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similarity_join_of_an_empty_table(docs):
    assert shingle_join.similar_documents(docs.where("false")).count() == 0


def test_benchmark_windows_match_a_plain_search(spark, docs):
    items = [" ".join(WORDS[5:25]), "one two", None, "", " ".join(WORDS[100:109] + ["w1"]), "w0 w1 w4 w9 w16 w25 w36 w49 w64 w81"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in decontaminate.find_matches(docs, benchmark).collect():
        words = split.findall((TEXTS[row.doc_id] or "").lower())
        hit, names = set(), set()
        for name, item in enumerate(items):
            own = split.findall(item or "")
            width = min(10, len(own))
            for start in range(len(own) - width + 1) if width else ():
                for at in range(len(words) - width + 1):
                    if words[at : at + width] == own[start : start + width]:
                        hit |= set(range(at, at + width))
                        names.add(str(name))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))


def test_token_files_return_what_the_tokenizer_gives(spark, docs):
    """One made-up text spells out a special token."""
    path, settings = run_dir(spark, "tokens-test"), queries.tokenizer_json()
    texts = [*TEXTS, "a <|endoftext|> b  <|endoftext|>"]
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(len(TEXTS), texts[-1])], "doc_id long, text string"))
    token_files.write_token_files(more, path, settings, shard_tokens=500)
    start, tokenizer, places = 0, Tokenizer.from_str(settings), {}
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        for place, token in enumerate(ids):
            places.setdefault(token, []).append((row.doc_id, place))
    frequent = max(places, key=lambda x: len(places[x]))
    for token in (50256, 0, frequent, 49_999):
        assert token_files.count_token(spark, path, token) == len(places.get(token, ()))
        assert sorted(map(tuple, token_files.find_token(spark, path, token).collect())) == places.get(token, [])


def test_token_files_of_an_empty_table_and_of_repeated_rows(spark, docs):
    empty, twice = run_dir(spark, "tokens-test"), run_dir(spark, "tokens-test")
    token_files.write_token_files(docs.where("false"), empty, queries.tokenizer_json())
    assert token_files.read_token_files(spark, empty).count() == token_files.count_token(spark, empty, 0) == 0
    one = docs.where("doc_id = 5")
    token_files.write_token_files(one.union(one), twice, queries.tokenizer_json())
    rows = token_files.read_token_files(spark, twice).orderBy("start").collect()
    assert [r.start for r in rows] == [0, rows[0].n_tokens] and rows[0].ids_crc32 == rows[1].ids_crc32


def test_special_tokens_can_be_plain_text():
    plain = token_files.Encoder(queries.tokenizer_json(), special_tokens=False)
    assert 50256 not in plain(pa.array(["a <|endoftext|> b"]))[0] and 50256 in token_files.Encoder(queries.tokenizer_json())(pa.array(["a <|endoftext|> b"]))[0]


def test_encoder_keeps_white_space_exact():
    encoder, tokenizer = token_files.Encoder(queries.tokenizer_json()), Tokenizer.from_str(queries.tokenizer_json())
    texts = ["a  b", "a   b", " a", "a ", "\n\n a \n\n b", "a\t \nb", "  ", "it's 's", "<|endoftext|> a", "a  b   c"]
    ids, lengths = encoder(pa.array(texts))
    expected = [tokenizer.encode(x, add_special_tokens=False).ids + [0] for x in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == expected


def test_wavelet_matrix_answers_from_its_bytes():
    ids = np.random.default_rng(3).integers(0, 50, 3_000).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 6).to_bytes())
    assert (matrix.decode() == ids).all() and (matrix.access(np.arange(3_000)) == ids).all()
    places = np.flatnonzero(ids == 7)
    assert matrix.rank(7, 1_500) == (ids[:1_500] == 7).sum()
    assert [matrix.select(7, k) for k in range(len(places))] == places.tolist()
    assert matrix.rank(63, 3_000) == 0 and not len(matrix.occurrences(63))
    assert all((matrix.occurrences(x) == np.flatnonzero(ids == x)).all() for x in range(50))


def test_repeated_lines_keep_the_first_and_find_near_ones(spark):
    line = " ".join(WORDS[:80])
    rows = [(1, f"{line}\nshort line"), (2, f"fresh words that nobody else has\n{line.upper()}!"), (3, line + " more\nshort line"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.removed_lines for r in line_dedup.repeated_lines(docs).collect()}
    assert found[2] == [1] and 1 not in found and set(found) <= {2, 3}
    assert line_dedup.drop_repeated_lines(docs).where("doc_id = 2").first().text == "fresh words that nobody else has"


def edits_between(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_repeated_lines_miss_no_similar_pair(spark):
    """Pairs of made-up lines with as many random edits as the rule allows, and one more, against all comparisons."""
    rng = np.random.default_rng(5)
    lines = []
    for length in [*range(5, 27), 60] * 4:
        line = [f"u{x}" for x in rng.integers(0, 10**6, length)]
        lines.append([x.translate(str.maketrans("0123456789", "abcdefghij")) for x in line])
        for more in (0, 1):
            other = list(lines[-1 - more])
            for _ in range(length // 5 + more):
                at, kind = int(rng.integers(len(other))), int(rng.integers(3))
                other[at : at + (kind != 0)] = ["new" + "abcdefghij"[rng.integers(10)]] * (kind != 1)
            lines.append(other)
    kept = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            longest = max(len(lines[a]), len(lines[b]))
            if min(len(lines[a]), len(lines[b])) >= 5 and edits_between(lines[a], lines[b]) <= longest // 5:
                old, new = max(kept[a], kept[b]), min(kept[a], kept[b])
                kept = [new if x == old else x for x in kept]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {i for i, x in enumerate(kept) if i != x}


def test_repeated_lines_count_every_word_of_a_long_line(spark):
    words = LONG.split()
    few, many = ([f"x{w}" if i % k == 0 else w for i, w in enumerate(words)] for k in (6, 4))
    docs = spark.createDataFrame([(1, LONG), (2, " ".join(few)), (3, " ".join(many))], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.repeated_lines(docs).collect()] == [2]


def test_short_lines_and_lines_without_spaces_repeat(spark):
    long = "今天天气很好我们一起去公园散步吧"
    texts = [f"Read more\n{long}\n---\n\nPage 1", f"{long}\nread on\n Read more\n\n---\nPage 2", long.replace("公", "花"), "明天要下雨所以大家都留在家里看书"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in line_dedup.repeated_lines(docs).collect()} == {1: [0, 2, 4], 2: [0]}


def test_short_lines_ignore_case_and_marks_but_not_digits(spark):
    """A column called _removed doesn't disturb; repeated rows are one document."""
    rows = [(1, "Read more\n17\n***", 0), (2, "READ, MORE!\n18\n***\n+++", 0), (2, "READ, MORE!\n18\n***\n+++", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _removed int")
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], (2, "18\n+++", 0), (2, "18\n+++", 0)]
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0


def test_normalised_lines_ignore_case_digits_and_marks(spark):
    lines = ["  A, b - c", "a  b\tc!", "x1 (22) é", "--", "a b c "]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(line_dedup.normalise("line"))
    assert [r[0] for r in rows.collect()] == ["a b c", "a b c", "x0 00 é", "", "a b c"]


def test_licence_phrases_and_expressions():
    scan = licenses.Scanner(licenses.BASE_PHRASES, licenses.NOTICES, licenses.ALLOWED)
    assert scan("Text. CC-BY, cc by; ALL rights reserved")[:5] == (8, 3, 1, 5, "cc-by,reserved")
    assert scan(None)[:5] == (0, 0, None, None, "")
    assert licenses.parse_expression("mit or (gpl-2.0 and isc) foo") == ["mit", "gpl-2.0", "isc", "and", "or"]
    assert licenses.evaluate(licenses.parse_expression("gpl-2.0 and mit or isc"))[0]
    assert not licenses.evaluate(licenses.parse_expression("(mit or isc) and gpl-3.0 with some-exception"))[0]
    assert licenses.parse_expression("( and") == []


def test_licence_notices_count_beside_a_tag():
    scan = licenses.Scanner(licenses.BASE_PHRASES, licenses.NOTICES, licenses.ALLOWED)
    gpl, tag = "GNU General Public License, version 3", "SPDX-License-Identifier:"
    cases = {
        f"{tag} MIT\n{gpl}": (False, 1.0), f"An SPDX license identifier is missing. {gpl}": (False, 0.9),
        f"{tag} MIT OR GPL-3.0-or-later\n{gpl}": (True, 1.0), f"{tag} MIT OR LGPL-3.0\nGNU General Public License version 3": (False, 1.0),
        f"{tag} BSD-3-Clause\nAll rights reserved.": (True, 1.0), f"{tag} MIT\n{tag} ?": (True, 1.0),
        "An SPDX license identifier is missing.": (True, 0.0), f"{tag} GPL-3.0": (False, 1.0),
    }
    assert {text: scan(text)[-2:] for text in cases} == cases


def test_language_network_learns_and_marks_the_unknown(spark):
    rng = np.random.default_rng(0)
    made = [("aa", "kalo mira tesu"), ("bb", "grzt schw blunk")]
    rows = [(i, " ".join(rng.permutation(made[i % 2][1].split() * 30)), made[i % 2][0]) for i in range(60)]
    network = language.train(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([*rows[40:], (98, None, "aa"), (99, "12 - 3", "aa")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, network).collect()}
    assert found == {r[0]: r[2] for r in rows[40:]} | {98: "und", 99: "und"}
    assert {r.lang_pred for r in language.predict_languages(docs, None).collect()} == {"und"}


def test_copies_of_a_text_take_one_place_in_the_training_sample(spark):
    rows = [(f"made up text {lang}", lang) for lang in ("aa", "bb", "cc", "dd") for _ in range(20)]
    network = language.train(spark.createDataFrame(rows, "text string, lang string"), sample_texts=4)
    assert network.languages == ["aa", "bb", "cc", "dd"]
