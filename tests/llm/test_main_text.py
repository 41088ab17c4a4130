from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokehouse.llm import dom
from spokehouse.llm.main_text import MainTextModel
from spokehouse.llm.optimizer import sigmoid
from spokehouse.llm.tree_model import Tree, TreeBatch
from spokehouse.runtime import create_literal_df
from tests.comparison import assert_rows
from tests.llm.texts import prose

PARENTS = [2, 2, 5, 5, 5, -1]
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <a> </a> <b> </b> <td> <hr> x".split()
LABELLED_SCHEMA = "html string, main_text string"


def make_small_tree() -> tuple[TreeBatch, np.ndarray]:
    tree = Tree(
        PARENTS, [["a"], ["a", "b"], ["c"], [], ["b", "unseen"], ["c", "a"]], [0.5] * 6
    )
    return TreeBatch([tree], {"a": 0, "b": 1, "c": 2}), np.random.default_rng(0).normal(
        0, 1, (3, 3)
    )


def compute_labelling_probabilities(
    trees: TreeBatch, weights: np.ndarray
) -> dict[tuple, float]:
    log_odds, evidence = trees.potentials(weights)
    unnormalized = {}
    for labels in product((0, 1), repeat=len(PARENTS)):
        positive_probs = sigmoid(
            log_odds[np.append(labels, 1)[PARENTS], range(len(PARENTS))]
        )
        unnormalized[labels] = np.prod(
            np.where(labels, positive_probs * np.exp(evidence), 1 - positive_probs)
        )
    return {
        labels: mass / sum(unnormalized.values())
        for labels, mass in unnormalized.items()
    }


def test_sum_product_matches_brute_force_marginals():
    trees, weights = make_small_tree()
    expected = sum(
        np.array(labels) * p
        for labels, p in compute_labelling_probabilities(trees, weights).items()
    )
    assert trees.sum_product(*trees.potentials(weights))[0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    (trees, weights), labels = make_small_tree(), (1, 0, 1, 0, 1, 1)

    def loss(perturbed: np.ndarray) -> float:
        return -np.log(compute_labelling_probabilities(trees, perturbed)[labels])

    steps = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert trees.gradient(weights, np.array(labels)).ravel() == pytest.approx(
        numerical_grad, abs=1e-6
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;lt; &#233;\n\t<b>b</b>c<br>d<p>e", ["a &lt; é bc d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</div></span></p>", ["a", "b", "c", "d"]),
        ('<p hidden>a</p><div style="display: none"><p>b</div><svg><g>c</svg>d', ["d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<![x]>a", ["a"]),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deep"),
        ("<p> </p>", []),
        ('<p>a < b<p>c <a href="cut', ["a < b", "c"]),
        ("<p>ends in R&D", ["ends in R&D"]),
        pytest.param("a" + "<!--" * 50_000, ["a"], id="open_comments"),
        pytest.param("a" + "<a " * 50_000, ["a"], id="open_tags"),
        pytest.param(f"&#{'9' * 5000};a", ["\ufffda"], id="huge_number"),
    ],
)
def test_parse_extracts_visible_text_blocks(html, blocks):
    assert [node.text for node in dom.parse(html) if node.text] == blocks


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_single_tree_preserving_text(fragments):
    nodes = dom.parse("".join(fragments))
    assert "".join(node.text or "" for node in nodes) == "x" * fragments.count("x")
    assert all(node.parent > index for index, node in enumerate(nodes[:-1]))


def page(seed: int, paragraphs: int = 0) -> tuple[str, str]:
    """Generate a synthetic (html, main_text) pair whose comments resemble the article text."""
    rng = Random(seed)

    def generate_paragraphs(count: int) -> list[str]:
        return [
            f"{prose(rng.randrange(10**9), rng.randint(3, 60))}." for _ in range(count)
        ]

    title = prose(seed, 4)
    body = generate_paragraphs(paragraphs or rng.randint(1, 8))
    menu = "".join(f'<li><a href="/">{word}</a>' for word in prose(-seed, 5).split())
    comments = "".join(f"<p>{text}" for text in generate_paragraphs(rng.randint(0, 9)))
    advert = f'<div class="ad">{generate_paragraphs(1)[0]}</div>' * rng.randint(0, 1)
    article = f"<h1>{title}</h1><p>{body[0]}{advert}{''.join(f'<p>{text}' for text in body[1:])}"
    html = f'<ul>{menu}</ul><div>{article}</div><div id="comments">{comments}</div><footer>{seed}'
    return html, "\n\n".join([title, *body])


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark):
    train_rows = [*map(page, range(150)), (None, "x"), ("<p>x", None), ("", "")]
    model = MainTextModel.fit(create_literal_df(spark, train_rows, LABELLED_SCHEMA))
    cases = [
        *map(page, range(1000, 1050)),
        page(1000),
        page(7, 3000),
        (None, ""),
        (" ", ""),
    ]
    pages_df = create_literal_df(spark, cases, LABELLED_SCHEMA).withColumn(
        "text", F.lit("old")
    )
    extracted_rows = model.extract(pages_df).collect()
    assert [row.text for row in extracted_rows] == [
        row.main_text for row in extracted_rows
    ]
    assert len(extracted_rows) == len(cases)
    assert_rows(model.extract(pages_df.filter("html IS NULL")), [(None, "", "", 0, 0)])


def test_fit_and_extract_handle_empty_input(spark):
    empty_df = create_literal_df(spark, [], LABELLED_SCHEMA)
    assert MainTextModel.fit(empty_df).extract(empty_df).collect() == []
