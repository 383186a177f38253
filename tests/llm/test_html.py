"""Test HTML block splitting, LSTM gradients and text extraction on layouts unseen in training.

All pages here, including their comments and notices, are synthetic test data.
"""

import random
import re
from html import unescape

import numpy as np
import pytest

from pantrylens.llm import html_extraction, lstm, queries
from pantrylens.llm.html_blocks import (
    FIRST_ARTICLE,
    LANDMARK,
    LINE,
    MOST_TEXT,
    join_blocks,
    split_blocks,
)
from pantrylens.llm.html_extraction import (
    extract_main_text,
    extract_main_text_batch,
    train_block_labeller,
)
from tests.llm.support import prose, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Layout placeholders: [n] expands to about n article words and (n) to about n boilerplate words.
MENU = "<a href=/1>(1)</a> <a href=/2>(2)</a> <a href=/3>(1)</a>"
LINKS = "<ul><li><a>(6)</a></li><li><a>(5)</a></li><li><a>(7)</a></li></ul>"
LAYOUTS = {
    "descriptive tags": f"""<header><h1>(2)</h1><nav>{MENU}</nav></header><main><article>
        <header><h1>[7]</h1></header><p>[60]<p>[3]<h2>[4]</h2><p>[80]</p><aside><p>(40)</p></aside>
        <ul><li>[5]<li>[9]</ul><blockquote>[20]</blockquote><p>[50]</p><footer>(6)</footer>
        </article><section id="comments"><h2>(2)</h2><article><p>(70)</p></article></section></main>
        <form><p>(12)</p><label>(1)</label><button>(1)</button></form>
        <footer><p>(25)</p></footer>""",
    "descriptive names": f"""<div class="cookieBanner"><p>(30)</p></div><div id="top-menu">{MENU}
        </div><div class="container"><div class="post-content"><h1>[6]</h1><p>[70]</p>
        <div class="ad-slot">(25)</div><p>[40]</p><p>[8]</p></div><div class="comments"><h3>(2)</h3>
        <div class="comment"><p>(60)</p></div><div class="comment"><p>(90)</p></div></div>
        <div class="sidebar_left"><p>(45)</p>{LINKS}</div></div><div class="footer">(12)</div>""",
    "comments in the article": """<article><h1>[5]</h1><div>[50]</div><div>[70]</div>
        <p class="newsletter">(20)</p><div>[30]</div><div class="reader-comments"><p>(50)</p>
        <p>(8)</p></div></article>""",
    "no names": f"""<div class="x1">{MENU}</div><div class="q7"><div><h1>[8]</h1><p>[70]</p>
        <p>[4]</p><p>[90]</p><p>[30]</p></div><div><h3>(2)</h3>{LINKS}</div></div>
        <div>(8) {MENU}</div>""",
    "a table": f"""<table><tr><td>{LINKS}</td><td><h1>[6]</h1><p>[80]</p><p>[60]</p></td>
        <td>{LINKS}</td></tr><tr><td>(7)</td></tr></table>""",
    "only an article": "<h1>[5]</h1><p>[40]</p><p>[12]</p>",
    "no article": f"<nav>{MENU}</nav><div class=ad>(30)</div><footer>(9)</footer>",
    "an advert as a line": """<article><h1>[5]</h1><p>[50]</p><p><span class="advert">(15)</span>
        </p><p>[60]</p><p>[30]</p></article>""",
    "teasers before the article": f"""<nav>{MENU}</nav><div class="sidebar"><article><h2><a>(5)</a>
        </h2><p>(20)</p></article></div><article><h1>[6]</h1><p>[70]</p><p>[50]</p></article>""",
    "a body that mentions adverts": """<article><h1>[5]</h1><div class="copy has-inline-ads"><p>[50]
        <p>[70]</p><div class="ad-box"><div><div><p>(25)</p></div></div></div><p>[40]</div>""",
    "more comments than article": """<article class="comments-open"><h1>[5]</h1><p>[30]</p><p>[20]
        </p><section class="comments"><h3>(2)</h3><p>(90)</p><p>(80)</p></section></article>""",
    "spaced paragraphs": """<article><h1>[5]</h1><div class="entry-content margin-top"><p>[50]</p>
        <p class="padding-top">[40]</p><p class="border-bottom">[60]</p><p>[30]</div></article>""",
}

# Article wrappers whose classes and IDs suggest boilerplate. Training generates none of these names.
WRAPPERS = [
    '<article class="post author-jane">{}</article>',
    '<div class="margin-top"><article>{}</article></div>',
    '<div class="layout has-sidebar"><main><article>{}</article></main><aside>(30)</aside></div>',
    '<article class="post comments-open">{}</article>',
    '<div id="adFreeLayout" class="cookie-consent-given"><div class="story">{}</div></div>',
    '<section class="nav-collapsed sticky-footer social-on"><article>{}</article></section>',
    '<div class="with-sidebar"><div class="tags-travel">{}</div><div id=sidebar>(40)</div></div>',
    '<form class="search-enabled"><main class="below-header promo-free">{}</main></form>',
]


def fill_layout(layout: str, rng: random.Random) -> tuple[str, str]:
    article_lines = []

    def fill_placeholder(placeholder: re.Match) -> str:
        text = prose(
            rng, max(round(int(placeholder[2]) * rng.uniform(0.5, 1.5)), 1), "bb"
        )
        article_lines.extend([text] if placeholder[1] == "[" else [])
        return text

    return re.sub(r"([\[(])(\d+)[\])]", fill_placeholder, layout), "\n".join(
        article_lines
    )


@pytest.fixture(scope="module")
def labeller(spark, sample):
    return train_block_labeller(spark.read.parquet(f"{sample}/pages.parquet"))


@pytest.mark.parametrize(
    "html, texts",
    [
        (None, []),
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;&#x41;\n\t d &lt;p&gt; </p>",
            ["a &amp; bc A d <p>"],
        ),
        ("<p><b>open<br><p>next<div>in</div>after", ["open", "next", "in", "after"]),
        ("one<br>line<br> <br/>two<hr>three", ["one line", "two", "three"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style>a<!-- b -->c',
            ["ac"],
        ),
        (
            "<p>a<svg><text>b</text></svg><span hidden>c</span><button>d</button>e",
            ["ae"],
        ),
        ('<div style="display: none"><p>a</div><p hidden>b<p>c', ["c"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div></b>d <![if x]>e",
            ["a", "b", "c", "d e"],
        ),
        ("<b><p>a</b>b</p><p>cut <a href", ["ab", "cut"]),
    ],
)
def test_split_blocks_extracts_visible_text(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_block_records_dom_path_and_link_density():
    html = '<body class="x"><div id="mainNav"><ul><li><a>ab</a>cd<li>e</ul></div><p>f'
    path = {(token, 2, MOST_TEXT) for token in ("div", ".main", ".nav")}
    path |= {("ul", 1, MOST_TEXT), ("li", 0, 0)}
    assert split_blocks(html) == [
        ("abcd", "li", path, 0.5, 0, 4, LINE),
        ("e", "li", path, 0.0, 1, 1, LINE),
        ("f", "p", {("p", 0, 0)}, 0.0, 3, 1, LINE),
    ]


def test_path_token_uses_distance_and_content_flags_of_nearest_element():
    html = "<div class=has-ad><article><h1>headline</h1><p class=ad>buy</article></div>"
    actual = [
        [token[1:] for token in block.path if token.word == ".ad"]
        for block in split_blocks(html)
    ]
    assert actual == [[(2, LANDMARK | FIRST_ARTICLE | MOST_TEXT)], [(0, 0)]]


def test_inline_element_with_class_splits_blocks_without_breaking_line():
    blocks = split_blocks(
        "<p>a <i class=ad>b</i>, <b class=x>c</b><p><i class=ad>d </i>e<p>f"
    )
    assert [block.text for block in blocks] == ["a", "b", ", c", "d", "e", "f"]
    assert join_blocks(blocks, [True] * 6) == "a b, c\nd e\nf"
    assert join_blocks(blocks, [True, False, True, False, True, False]) == "a , c\ne"


def test_predictions_match_unbatched_reference_lstm():
    rng = np.random.default_rng(2)
    initial_weights = lstm.init_weights(5, 4, 3)
    weights = {
        name: rng.standard_normal(values.shape)
        for name, values in initial_weights.items()
    }
    sequences = [rng.standard_normal((length, 5)) for length in (3, 0, 7, 1, 7)]

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def run_lstm(inputs, direction: str) -> list:
        hidden = np.zeros(3)
        cell = np.zeros(3)
        outputs = []
        for x in inputs:
            gates = (
                x @ weights[f"{direction}_input"]
                + hidden @ weights[f"{direction}_state"]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(
                gates + weights[f"{direction}_bias"], 4
            )
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            outputs.append(hidden := sigmoid(output_gate) * np.tanh(cell))
        return outputs

    expected = []
    for sequence in sequences:
        inputs = np.tanh(sequence @ weights["dense"] + weights["dense_bias"])
        for activations in zip(
            inputs,
            run_lstm(inputs, "forward"),
            run_lstm(inputs[::-1], "backward")[::-1],
        ):
            expected += [
                *sigmoid(
                    np.hstack(activations) @ weights["output"] + weights["output_bias"]
                )
            ]
    offsets = np.cumsum([0, *map(len, sequences)])
    assert lstm.predict(weights, np.vstack(sequences), offsets) == pytest.approx(
        expected
    )


def test_training_batches_do_not_truncate_long_pages():
    examples = [(split_blocks("<p>a" * size), [True] * size) for size in (3, 40, 2000)]
    batches = html_extraction._iter_training_batches(examples, seed=0)
    assert {size for _ in range(6) for size in np.diff(next(batches)[1])} == {
        3,
        40,
        2000,
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in lstm.init_weights(5, 4, 3).items()}
    features = 20 * rng.standard_normal((9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.random(9) < 0.5

    def compute_loss(weight_overrides: dict) -> float:
        probabilities = lstm.predict(weights | weight_overrides, features, offsets)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in lstm.compute_gradients(
        weights, features, offsets, labels
    ).items():
        perturbation = 1e-6 * rng.standard_normal(gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    weights = lstm.init_weights(5, 4, 3)
    offsets = np.array([0, 3, 8])
    features = np.random.default_rng(1).standard_normal((8, 5))
    baseline = lstm.predict(weights, features, offsets)
    features[5] += 50
    assert (lstm.predict(weights, features, offsets) != baseline).tolist() == [
        False
    ] * 3 + [True] * 5


@pytest.mark.parametrize("wrapper", WRAPPERS)
@pytest.mark.parametrize("headline", ["h1", "h2"])
def test_extracts_article_despite_misleading_wrapper_names(labeller, wrapper, headline):
    rng = random.Random(2)
    body = f"<{headline}>[6]</{headline}><p>[50]<p>[70]<p>[30]</p>"
    layouts = [
        wrapper.format(body),
        f"<nav>{MENU}</nav>{wrapper.format(body)}<footer>(9)</footer>",
    ]
    pages, articles = zip(*[fill_layout(layout, rng) for layout in layouts * 10])
    assert extract_main_text_batch(pages, labeller) == list(articles)


def test_removes_inline_advert_and_keeps_inline_author(labeller):
    rng = random.Random(3)
    for _ in range(20):
        title, start, advert, author, end = (
            prose(rng, size, "bb") for size in (5, 30, 6, 2, 20)
        )
        body = f"""<p>{start} <span class="advert">{advert}</span> {end}</p>
            <p>{end} <span class="author">{author}</span>, {start}</p>"""
        (text,) = extract_main_text_batch(
            [f"<article><h1>{title}</h1>{body}</article>"], labeller
        )
        assert text == f"{title}\n{start} {end}\n{end} {author}, {start}"


def test_extraction_preserves_edge_case_rows(spark, labeller):
    rng = random.Random(1)
    long_page, long_text = fill_layout(
        f"<nav>{MENU}</nav><article>{'<p>[30]' * 4000}</article>", rng
    )
    nested_page, nested_text = fill_layout(
        f"{'<div>' * 3000}<article><h1>[5]</h1><p>[60]", rng
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_page),
        *[(None, "u", nested_page)] * 2,
    ]
    pages_df = with_clashing_columns(
        create_dataframe(spark, rows, PAGES_SCHEMA)
    ).selectExpr("*", "1 AS TEXT")
    result_df = extract_main_text(pages_df, labeller)
    assert result_df.columns == [*pages_df.columns[:-1], "text"]
    expected = [(1, ""), (2, ""), (3, long_text), *[(None, nested_text)] * 2]
    assert_same_rows(result_df["page_id", "text"], expected)


def test_empty_input_returns_no_rows(spark):
    pages_df = create_dataframe(spark, [], PAGES_SCHEMA)
    labeller = train_block_labeller(pages_df, composed_pages=20, steps=2)
    assert not collect_rows(extract_main_text(pages_df, labeller))


def test_page_texts_query_generalizes_beyond_training_sample(spark, data_dir):
    source_dir, expected = data_dir / "sf0.1", []
    for page_id, url, html in collect_rows(
        spark.read.parquet(f"{source_dir}/pages.parquet")
    ):
        parts = re.split(
            r"</?(?:h1|p)>", html.split("<article>")[1].split("</article>")[0]
        )
        lines = [
            " ".join(unescape(re.sub(r"<\w+>", "", part)).split()) for part in parts
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, source_dir), expected)
