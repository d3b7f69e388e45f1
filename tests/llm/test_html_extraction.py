"""Tests for HTML block parsing, the LSTM labeller and article extraction, using synthetic pages."""

import html
import re

import numpy as np
import pytest

from playmart.llm import html_extraction, lstm, queries
from playmart.llm.html_blocks import extract_leaf_blocks
from tests.llm.corpus import prose, stored, write_corpus
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def labeller(small_dir):
    return html_extraction.fit_sample(
        [page for (page,) in stored(small_dir, "pages", "html")]
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P>a <B>b</b>c<br>d<p>\n e \t f </p>g", ["a bc d", "e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &nosuch; 1 < 2",
            ["<p> &amp; é😀 &nosuch; 1 < 2"],
        ),
        (
            '<script>x="</p>"</SCRIPT>a<!-- <p>b --><style>p{}</style><title>t</title>c',
            ["ac"],
        ),
        ("<div title='a > b' x=\"it's\">a</div></span></div>b<p", ["a", "b"]),
        ("<p>a <acronym>b</acronym> <svg><path d='M0'/></svg>c<p>d", ["a b c", "d"]),
        ("a<script>never closed", ["a"]),
        ("<p>&nbsp;<p>&#" + "9" * 5000 + ";&#00000000065;", ["�A"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_splits_malformed_html_into_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_forward_pass_matches_reference_implementation():
    rng = np.random.default_rng(3)
    weights = lstm.init_weights(3, 2, rng)
    features = rng.normal(size=(9, 3))
    offsets = [0, 2, 2, 9]

    def iter_hidden_states(inputs, gate_weights):
        hidden = cell = np.zeros(2)
        for x in inputs:
            input_gate, forget_gate, output_gate, candidate = (
                np.r_[x, hidden, 1] @ gate_weights
            ).reshape(4, 2)
            cell = cell / (1 + np.exp(-forget_gate)) + np.tanh(candidate / 2) / (
                1 + np.exp(-input_gate)
            )
            yield (hidden := np.tanh(cell) / (1 + np.exp(-output_gate)))

    expected = []
    for dense in np.split(np.tanh(features @ weights["dense"]), offsets[1:-1]):
        backward = list(iter_hidden_states(dense[::-1], weights["backward"]))[::-1]
        for activations in zip(
            dense, iter_hidden_states(dense, weights["forward"]), backward, strict=True
        ):
            expected.append(
                1 / (1 + np.exp(-np.concatenate(activations) @ weights["output"]))
            )
    assert lstm.predict_proba(weights, features, np.array(offsets)) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = lstm.init_weights(3, 2, rng)
    features = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def compute_loss(overrides):
        p = lstm.predict_proba(weights | overrides, features, offsets)
        return -np.log(np.where(labels, p, 1 - p)).mean()

    for name, gradient in lstm.compute_gradients(
        weights, features, offsets, labels
    ).items():
        step = rng.normal(scale=1e-6, size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_lstm_uses_bidirectional_context():
    rng = np.random.default_rng(2)

    def make_span_example():
        features, (start, end) = np.zeros((12, 3)), sorted(
            rng.choice(12, 2, replace=False)
        )
        features[:, 0] = features[start, 1] = features[end, 2] = 1
        return features, (np.arange(12) > start) & (np.arange(12) < end - 1)

    weights = lstm.fit([make_span_example() for _ in range(300)], hidden=8, updates=300)
    features, labels = zip(*[make_span_example() for _ in range(50)], strict=True)
    predictions = (
        lstm.predict_proba(weights, np.vstack(features), np.arange(51) * 12) >= 0.5
    )
    assert (predictions == np.hstack(labels)).mean() > 0.99


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = stored(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in sorted(pages)
    ]
    assert collect_sorted_rows(queries.page_texts(spark, medium_dir)) == expected


LAYOUTS = [
    """<header><h1>Site</h1><p>{other}</header><div id=cookie-bar>{other}<button>OK</button></div>
    <main><article><h1>Title</h1><p>{first}<div class="ad slot">{other}</div><p>{second}
    <section id="comments"><h2>Replies</h2><article><p>{other}</article></section></article></main>
    <aside><p>{other}</aside><form><label>Name</label><input></form><footer>{other}</footer>""",
    """<body class="has-sidebar"><div class=x1><a href=/>Home</a> | <a href=/a>About us</a></div>
    <div class=x2><h2>Title</h2><p>{first}</p><p>{second}</p></div>
    <div class=x3>© 2020 Site</div>""",
    """<table><tr><td><ul><li><a href=/>One</a><li><a href=/>Two</a></ul>
    <td><h1>Title</h1>{first}<p>{second}<td class=rightSidebar>{other}</table>""",
    """<form><div class=sidebar-layout><header>{other}</header><main><article><header><h1>Title</h1>
    </header><div>{first}</div><div>{second}</div><footer>{other}</footer></article>
    </main>{other}""",
]


@pytest.mark.parametrize(
    "layout", LAYOUTS, ids=["landmarks", "plain divs", "table", "wrapped"]
)
def test_extraction_generalizes_to_layouts_not_in_sample(labeller, layout):
    first, second, boilerplate = (
        " ".join(prose(40, seed).split()) for seed in range(3)
    )
    page = layout.format(first=first, second=second, other=boilerplate)
    assert html_extraction.extract_main_texts([page], labeller) == [
        f"Title\n\n{first}\n\n{second}"
    ]


ARTICLE_TEMPLATE = "<h1>Title</h1><p>{first}</p><p>{second}</p>"
MISLEADING_LAYOUTS = [
    f'<div class="content-sidebar-wrap"><article>{ARTICLE_TEMPLATE}</article></div>',
    f'<form id="aspnetForm"><article>{ARTICLE_TEMPLATE}</article></form>',
    f'<div class="page header-fixed"><article>{ARTICLE_TEMPLATE}</article></div>',
    f'<main><article class="post comments-open">{ARTICLE_TEMPLATE}</article></main>',
    '<article><h1>Title</h1><p>{first}<section id="binary-search"><p>{second}</section></article>',
    '<article><h1>Title</h1><p>{first}</p><ins class="ad">{other}</ins><p>{second}</article>',
    "<article><h1>Title</h1><p>{first} <span class=advertisement>Buy</span><p>{second}</article>",
    f'<article>{ARTICLE_TEMPLATE}</article><div id="responses"><h3>Replies</h3><p>{{other}}</div>',
    f'<main><article>{ARTICLE_TEMPLATE}</article><div class="kommentare"><p>{{other}}</div></main>',
]


@pytest.mark.parametrize(
    "layout", MISLEADING_LAYOUTS, ids=range(len(MISLEADING_LAYOUTS))
)
def test_extraction_is_robust_to_misleading_or_missing_classes_and_ids(
    labeller, layout
):
    first, second, boilerplate = (
        " ".join(prose(40, seed).split()) for seed in range(3)
    )
    page = layout.format(first=first, second=second, other=boilerplate)
    full_page = (
        f"<html><body><nav><a href=/>Home</a></nav>{page}<footer>Imprint</footer>"
    )
    expected = f"Title\n\n{first}\n\n{second}"
    assert (
        html_extraction.extract_main_texts([page, full_page], labeller)
        == [expected] * 2
    )


# Layouts held out from training. Placeholders: + for article text, ~ for boilerplate.
HELD_OUT_LAYOUTS = {
    "blog": """<body><div id=page class="site has-right-sidebar"><header id=masthead><p>~<nav><ul>
        <li><a>Home</a></ul></nav></header><div id=content class=site-content><main id=main>
        <article class="post-17 post type-post hentry tag-search"><header class=entry-header>
        <h1>+</h1></header><div class=entry-content><p>+<h2>+</h2><p>+<ul><li>+<li>+</ul></div>
        </article><div id=comments class=comments-area><ol class=comment-list><li class=comment>
        <article class=comment-body><div class=comment-content><p>~</div></article></ol></div>
        </main><aside class=widget-area><section class=widget><p>~</aside></div><footer>~""",
    "news": """<div class=cookie-banner><p>~</p><button>OK</button></div><div class=l-sticky-nav>
        <div role=main><div class=story-body><h1>+</h1><figure><figcaption>+</figure><p>+
        <div class=ad-container>~</div><p>+<blockquote><p>+</blockquote><aside><p>~</aside><p>+
        </div><section class=most-read><h2>Most read</h2><p>~<p>~</section></div></div>""",
    "manual": """<div class=docs-with-sidebar><nav><p>~</nav><main><h1>+</h1><p>+
        <section id=user-login><h2>+</h2><p>+<pre>+</pre></section><section id=error-dialog><p>+
        <dl><dt>+<dd>+</dl></section></main></div><div role=contentinfo>~</div>""",
    "portal": """<form id=mainForm><table><tr><td class=leftMenu>~<td><div id=article><h2>+</h2>
        <div>+</div><div>+</div></div><div id=leserbriefe><div>~</div><div>~</div></div>""",
}


@pytest.mark.parametrize("family", HELD_OUT_LAYOUTS)
def test_held_out_layouts_reach_high_block_precision_and_recall(labeller, family):
    def fill_placeholder(match: re.Match) -> str:
        index = len(texts["+"]) + len(texts["~"])
        text = " ".join([str(index), *prose(4 + index % 50, index).split()])
        texts[match[0]].add(text)
        return text

    texts = {"+": set(), "~": set()}
    pages = [
        re.sub("[+~]", fill_placeholder, HELD_OUT_LAYOUTS[family]) for _ in range(20)
    ]
    extracted = set(
        "\n\n".join(html_extraction.extract_main_texts(pages, labeller)).split("\n\n")
    )
    assert len(extracted & texts["+"]) >= 0.95 * max(len(extracted), len(texts["+"]))


def test_extract_text_handles_edge_case_pages(spark, labeller, tmp_path):
    paragraphs = [f"line {i} of many" for i in range(20_000)]
    long_page = "<article><p>" + "<p>".join(paragraphs) + "</article><footer>end"
    pages = [(1, None), (2, ""), (3, "<nav><a>x</a></nav>"), (4, long_page)] + [
        (None, "<main>é")
    ] * 2
    pages_df = queries.read_table(spark, write_corpus(tmp_path, pages=pages), "pages")
    actual = collect_sorted_rows(
        html_extraction.extract_text(pages_df, labeller), "page_id", "text"
    )
    assert actual == [(None, "é")] * 2 + [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n\n".join(paragraphs)),
    ]
