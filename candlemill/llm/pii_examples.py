"""Synthetic labelled sentences for training the default span model. No value belongs to a real person.

Each sentence embeds a value and its typical context in random filler text. Hard negatives, such as release
dates, order numbers and checksums, teach the model not to tag values that only resemble PII.
"""

import random
import re
import string

from candlemill.llm.span_crf import Example, Span

# Value template placeholders: # digit, ^ uppercase letter, ~ uppercase letter or digit, % hex digit, ? alphanumeric.
# <given>, <month> and <street> are sampled from WORD_LISTS; <word> is a pseudo-word and <Word> a capitalized one.
PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_uppercase + string.digits,
    "%": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}
WORD_LISTS = {
    "given": (
        "Alice Anna Carlos Carmen Claire Daniel David Elena Emma Hans James Jean John José Julia Laura Linda Lucas "
        "Maria Marie Mary Michael Olivia Paul Peter Pierre Robert Sarah Sofia Stefan Susan Thomas William"
    ).split(),
    "month": "January February March April May June July August September October November December".split(),
    "street": "Street Avenue Road Lane Drive Boulevard Court Way".split(),
}
DATE_TEMPLATES = [
    "##/##/19##",
    "19##-##-##",
    "##.##.19##",
    "## <month> 19##",
    "# <month> 19##",
    "<month> ##, 19##",
]
LONG_NUMBER_TEMPLATES = [
    "#" * 8,
    "#" * 10,
    "#" * 12,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
]
DIGEST_TEMPLATES = ["%" * 18, "%" * 32, "%" * 40]
# Entries are (kind, value templates, context templates). An empty kind marks hard negatives.
ENTITY_TEMPLATES = [
    ("person", ["<given> <Word>", "<given> ^. <Word>"], ["{}"]),
    (
        "person",
        ["<Word> <Word>", "<given> <Word>", "<Word>"],
        ["Mr. {}", "Mrs. {}", "Ms. {}", "Dr. {}", "Prof. {}"],
    ),
    (
        "person",
        ["<Word> <Word>", "<given> <Word>"],
        ["my name is {}", "Name: {}", "Dear {},", "signed by {}"],
    ),
    (
        "person",
        ["<Word> <Word>", "<Word>"],
        ["Herr {}", "Frau {}", "Monsieur {}", "Madame {}", "Señor {}", "Sra. {}"],
    ),
    (
        "address",
        ["## <Word> <street>", "### <Word> <street>", "#### <Word> <Word> <street>"],
        ["{}", "lives at {}"],
    ),
    (
        "address",
        ["## rue <Word>", "## rue de <Word>", "Calle <Word> ##", "<Word> Straße ##"],
        ["{}", "Address: {}"],
    ),
    (
        "birth_date",
        DATE_TEMPLATES,
        [
            "born on {}",
            "born {}",
            "date of birth: {}",
            "DOB: {}",
            "geboren am {}",
            "nacido el {}",
        ],
    ),
    (
        "telephone",
        ["(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"],
        ["{}", "call {}", "Tel. {}"],
    ),
    (
        "telephone",
        ["+# (###) ###-####", "+## ## #### ####", "+## ### #######"],
        ["{}", "phone: {}"],
    ),
    (
        "telephone",
        ["###-####", "0### ######", "### ### ####", "0#########"],
        ["phone: {}", "Tel. {}", "call me at {}"],
    ),
    ("national_id", ["###-##-####"], ["{}", "SSN {}", "SSN: {}"]),
    (
        "national_id",
        ["^########", "#########", "########^"],
        ["passport {}", "passport number {}", "DNI {}"],
    ),
    (
        "account",
        ["^^" + "#" * 20, "^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14],
        ["{}", "IBAN {}", "IBAN: {}"],
    ),
    (
        "account",
        LONG_NUMBER_TEMPLATES,
        ["account {}", "account number {}", "card number {}", "Konto {}"],
    ),
    (
        "secret",
        [*DIGEST_TEMPLATES, "?" * 24, "~" * 20],
        ['token = "{}"', "api_key={}", "secret: {}", "Bearer {}"],
    ),
    (
        "secret",
        [*DIGEST_TEMPLATES, "?" * 10, "<word>##", "<Word>####"],
        ["password={}", "password: {}", 'password = "{}"'],
    ),
    ("secret", ["AKIA" + "~" * 16, "ghp_" + "?" * 36], ["{}"]),
    (
        "",
        DATE_TEMPLATES,
        ["{}", "published on {}", "updated {}", "Date: {}", "am {}", "el {}"],
    ),
    ("", LONG_NUMBER_TEMPLATES, ["{}", "{}", "order {}", "order number {}", "ISBN {}"]),
    (
        "",
        [*DIGEST_TEMPLATES, "?" * 10, "~" * 20],
        ["{}", "commit {}", "checksum: {}", 'id = "{}"', "ref={}"],
    ),
    (
        "",
        ["#", "##", "####", "#.#", "#.#.#", "###.##.###.###", "##:##", "####-####"],
        ["{}", "version {}", "page {}"],
    ),
    (
        "",
        ["<word>", "<Word>", "<word>.##@<word>.com"],
        ["{}", "Note: {}", 'mode = "{}"', "type={}", '"{}"', "({})"],
    ),
    (
        "",
        ["<Word> <Word>", "<Word> <Word> <Word>", "^^^ <Word> <Word>", "^^ ^^-^^ #.#"],
        ["{}", "the {}", "under {}"],
    ),
    (
        "",
        [" ".join(["<Word>"] * count) for count in (2, 2, 3, 4, 7, 10)],
        ["{}", "{},", "\n{}\n"],
    ),
    (
        "",
        [
            "^^^ <Word> <Word> <Word>",
            "^^^ <Word>",
            "<Word> ^^^",
            "<Word>. <Word> <Word>",
        ],
        ["{}", "the {}, version"],
    ),
    (
        "",
        ["<Word> ##", "## <Word>", "#### <Word> <Word>", "<Word> <Word>, <Word> #.#"],
        ["{}", "Copyright {}"],
    ),
]
COMMON_WORDS = "a and at by for in is of on the to was with der die und am de la le et el en y".split()
SYLLABLES = "an ba ce do el fi ga ho in jo ka lu me no or pa qui re sa ti ul ve wa é ö ñ".split()


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` labelled sentences, deterministically for a given seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice([1, 1, 2])):
        kind, value_templates, context_templates = rng.choice(ENTITY_TEMPLATES)
        prefix, suffix = rng.choice(context_templates).split("{}")
        value = re.sub(
            r"<(\w+)>|[#^~%?]",
            lambda match: _expand_placeholder(match[1] or match[0], rng),
            rng.choice(value_templates),
        )
        text = f"{text} {prefix}"
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += f"{value}{suffix}{rng.choice(['', '', '.', ','])} {_generate_filler(rng) or rng.choice(COMMON_WORDS)}"
    # Truncate some sentences immediately after their last labelled span.
    return Example(
        text[: spans[-1].end] if spans and rng.random() < 0.15 else text, spans
    )


def _expand_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder in ("word", "Word"):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))
        return word.capitalize() if placeholder == "Word" else word
    return rng.choice(PLACEHOLDER_CHARSETS.get(placeholder) or WORD_LISTS[placeholder])


def _generate_filler(rng: random.Random) -> str:
    """Generate short punctuated filler text, occasionally with repeated words, uppercase or symbol separators."""
    if rng.random() < 0.03:
        return " ".join([_expand_placeholder("Word", rng)] * rng.randint(2, 6))
    words = []
    for _ in range(rng.randint(0, 4)):
        word = (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.4
            else _expand_placeholder("word", rng)
        )
        starts_sentence = words and words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice(["", "", "", "", ".", ".", ","])
        )
    text = rng.choice([" "] * 12 + ["! ", " | ", " * "]).join(words)
    return text.upper() if rng.random() < 0.08 else text
