"""Test main text extraction, including on layouts unseen during training. All pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest

from tests.llm.support import collect_by_id, prose, with_conflicting_columns
from tillcast.llm.html_blocks import (
    vectorize_blocks,
    parse_leaf_blocks,
    compute_layout_features,
)
from tillcast.llm.lstm import BiLstm
from tillcast.llm.main_text import extract_main_text, train_block_labeller
from tillcast.sources.tables import load

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = [
    """<header><h1><a href=/>{0}</a></h1><p>{1}</p></header><div id=cookie-notice><p>{2}</p></div>
    <main><article><header><h1>{title}</h1></header>{body}<div class="share-bar">{0}</div><footer>{1}</footer></article>
    <section id="comments"><h2>{0}</h2><article class="comment"><p>{2}</p></article></section></main>
    <aside><p>{2}</p></aside><form><label>{0}</label><button>{0}</button></form><footer><p>{1}</p></footer>""",
    """<div class="top"><ul><li><a href=/a>{0}</a><li><a href=/b>{0}</a></ul></div><div class="wrap has-sidebar">
    <div class="post-body"><h1>{title}</h1>{body}<div class="adSlot">{1}</div></div>
    <div class="sidebar"><p>{2}</p></div></div><div class="comment-list"><p>{2}</p></div>""",
    """<div class="x1"><a href=/a>{0}</a> | <a href=/b>{0}</a></div><div class="x2"><h1>{title}</h1>{body}</div>
    <div class="x3"><p>{1}</p></div><div class="x4">&copy; {0}</div>""",
    """<table><tr><td><a href=/a>{0}</a><br><a href=/b>{0}</a><td><h2>{title}</h2>{body}<tr><td>{1}</table>""",
    """<form id=all><div role=navigation>{0}</div><div id=content><h1>{title}</h1><div class=text>{body}</div></div>
    <div hidden>{2}</div><noscript>{1}</noscript></form>""",
    """<div>{1}</div><main><h1>{title}</h1><div>{body}</div></main><div><article><h3>{0}</h3></article></div>""",
]


def make_synthetic_page(seed: int, layout: str) -> tuple[str, str]:
    def make_sentence(n: int, n_words: int) -> str:
        return " ".join(prose(100 * seed + n, n_words).split())

    blocks = [
        make_sentence(0, 6),
        *(
            make_sentence(n, (40, 3, 25, 9)[n % 4]) + "."
            for n in range(4, 7 + seed % 9)
        ),
    ]
    tags = [
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<p>{}",
        "<ul><li>{}</li></ul>",
        "<blockquote>{}</blockquote>",
    ]
    body = "".join(tags[n % 5].format(block) for n, block in enumerate(blocks[1:]))
    page = layout.format(
        make_sentence(1, 2),
        make_sentence(2, 8) + ".",
        make_sentence(3, 45) + ".",
        title=blocks[0],
        body=body,
    )
    return (
        f"<html><head><title>t</title></head><body>{page}</body></html>",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def labeller(spark, folders):
    return train_block_labeller(load(spark, folders["medium"], "pages"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "a<b>b</b> c<br>d<P>e &amp;amp; &#233;&nbsp;\n f<p>g",
            ["ab c d", "e &amp; é f", "g"],
        ),
        (
            "<script>x='</p>'</script><!-- <p>no --><style>p{}</style><p title='a>b'>1 < 2",
            ["1 < 2"],
        ),
        (
            "</div><div>a<svg/>b<svg><text>no</text></svg><![CDATA[no]]></span>c<!-- open",
            ["abc"],
        ),
        ("<p>&#" + "9" * 5000 + ";<div", ["\ufffd"]),
    ],
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)[0]] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>x", "</p>", "<a href='", "<!--", "<", "<script", "&#1", '<p a="']
)
def test_processes_adversarial_html_in_linear_time(unit):
    start_time = time.process_time()
    blocks, elements = parse_leaf_blocks(unit * 40_000)
    vectorize_blocks(blocks, compute_layout_features(blocks, elements))
    assert time.process_time() - start_time < 10


def test_gradients_match_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(0)
    model, lengths = BiLstm(3, 2, rng), [2, 0, 4, 1]
    model.weights = {
        name: weight.astype(float) for name, weight in model.weights.items()
    }
    inputs = rng.standard_normal((7, 3))
    labels = rng.integers(2, size=7)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.predict(inputs, lengths))).mean()

    for name, gradient in model.gradients(inputs, lengths, labels).items():
        delta = rng.standard_normal(gradient.shape) * 1e-7
        loss_before = compute_loss()
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
    perturbed = inputs + (np.arange(7) == 3)[:, None]
    assert np.flatnonzero(
        model.predict(perturbed, lengths) != model.predict(inputs, lengths)
    ).tolist() == [2, 3, 4, 5]


def test_extracts_articles_from_held_out_pages(spark, folders, labeller):
    pages_df = load(spark, folders["large"], "pages")
    extracted = collect_by_id(extract_main_text(pages_df, labeller), "page_id")
    n_correct = 0
    for page in pages_df.collect():
        parts = re.split(
            "<[^>]*>", page.html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        n_correct += tuple(extracted[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
    assert n_correct == len(extracted)


def test_generalizes_to_unseen_layouts(spark, labeller):
    samples = [
        make_synthetic_page(seed, LAYOUTS[seed % len(LAYOUTS)]) for seed in range(100)
    ]
    pages_df = spark.createDataFrame(
        [(n, "", page) for n, (page, _) in enumerate(samples)], PAGES_SCHEMA
    )
    extracted = collect_by_id(extract_main_text(pages_df, labeller), "page_id")
    assert sum(extracted[n].text == text for n, (_, text) in enumerate(samples)) >= 95


def test_learns_from_ground_truth_text_without_semantic_markup(spark):
    layout = (
        "<div><p>{1}</p><h1>{title}</h1>{body}<div class=zz9><p>{2}</p></div></div>"
    )
    samples = [make_synthetic_page(seed, layout) for seed in range(150)]
    pages_df = spark.createDataFrame(
        [(n, "", *page) for n, page in enumerate(samples)],
        f"{PAGES_SCHEMA}, known string",
    )
    supervised_labeller = train_block_labeller(
        pages_df.filter("page_id < 100"), known_text="known"
    )
    extracted = collect_by_id(
        extract_main_text(pages_df.filter("page_id >= 100"), supervised_labeller),
        "page_id",
    )
    assert sum(row.text == samples[n][1] for n, row in extracted.items()) >= 45


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"Paragraph {n} of a very long article." for n in range(20_000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    rows = [
        (0, None, None),
        (0, None, None),
        (None, "u", ""),
        (2, "u", "<nav>menu</nav>"),
        (3, "u", long_page),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (4, "u", "Only some text.")], PAGES_SCHEMA)
    )
    texts = [row.text for row in extract_main_text(pages_df, labeller).collect()]
    assert texts == ["", "", "", "", "\n\n".join(paragraphs), "Only some text."]
    assert (
        extract_main_text(
            pages_df.limit(0), train_block_labeller(pages_df.limit(0))
        ).count()
        == 0
    )
