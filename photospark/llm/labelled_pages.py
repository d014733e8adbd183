"""Labelled pages from which the main-text model is trained.

The pages are made up for training. ``data-main`` tells for an element and all
below it whether it belongs to the main text.
"""

PAGES = (
    """<body data-main="0"><header class="site-header"><a href="/">Daily Post</a><p>News since 1950</p></header>
<nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Arts</a></li></ul></nav>
<article data-main="1"><h1>Harvest begins early</h1><p>Growers in the valley started picking two weeks ahead of the usual date this year.</p>
<p>The <b>dry spring</b> is one reason, says the <a href="/coop">cooperative</a>, and the mild winter is another one.</p>
<ul><li>Apples are ready in most places</li><li>Pears will follow in ten days or so</li></ul></article>
<footer><p>&copy; Daily Post</p><a href="/imprint">Imprint</a></footer></body>""",
    """<body data-main="0"><div class="cookie-notice"><p>We use cookies to make this site work well.</p><button>Accept</button></div>
<div id="menu"><a href="/1">Home</a><a href="/2">Shop</a></div><div class="ad"><p>Buy two lamps and pay for only one of them.</p></div>
<div class="content" data-main="1"><h2>How to repair a lamp</h2><p>Pull the plug first. Then open the socket with a small screwdriver.</p>
<blockquote>Never work on a live wire.</blockquote><pre>black to brass, white to silver</pre><p>Close it again.</p></div>
<div class="sidebar"><h3>Related posts</h3><ul><li><a href="/x">Ten lamps</a></li><li><a href="/y">Best bulbs</a></li></ul></div>
<div class="footer"><a href="/terms">Terms</a></div></body>""",
    """<body data-main="0"><nav class="breadcrumb"><a href="/">Start</a></nav><main data-main="1"><article><h1>River report</h1>
<p>Water levels rose by half a metre overnight after heavy rain in the hills.</p><div class="advert" data-main="0"><p>Sponsored: boots for every weather, now cheaper.</p></div>
<p>No damage was reported.</p><figure><img src="r.png"><figcaption>The river at noon</figcaption></figure>
<section class="comments" id="comments" data-main="0"><h3>Comments</h3><div class="comment"><p>I saw it from the bridge and it was impressive.</p></div>
<form><label>Your comment</label><input name="c"></form></section></article></main>
<aside><p>Subscribe to our weekly letter and never miss a report.</p></aside></body>""",
    """<body data-main="0"><div class="banner notice"><p>The site will be down for repairs on Sunday morning.</p></div><div class="wrap"><section class="post" data-main="1">
<h1>Notes on bread</h1><div><p>Flour, water, salt and time are all it takes to bake a good loaf at home.</p></div>
<table><tr><th>Flour</th><td>500 g</td></tr><tr><th>Water</th><td>350 g</td></tr></table><h2>Baking</h2><p>Use a hot oven.</p></section>
<section class="newsletter"><form action="/s"><p>Enter your address to get new recipes.</p><input><button>Go</button></form></section>
<div class="share social"><a href="#f">Share</a><a href="#t">Post</a></div></div><footer>Written by hand. All rights reserved.</footer></body>""",
    """<body data-main="0"><aside class="promo"><h3>Offer</h3><p>Half price on every book until the end of the month.</p></aside><div id="main" data-main="1">
<p>The committee met on Monday to discuss the new timetable for the island ferry.</p><p>It decided nothing.</p><p>A second meeting follows in May, when the figures for the winter are known.</p>
<div><h3>Background</h3><p>The ferry has run since 1911.</p><ol><li>Spring: four trips</li><li>Summer: nine trips</li></ol></div></div>
<div class="comments"><p>First!</p><p>They should ask the people who live there.</p></div><div class="widget"><a href="/w">Weather</a></div></body>""",
    """<body data-main="0"><header><h1>My pages</h1><nav><a href="/">Home</a><a href="/about">About</a></nav></header><form class="search"><input><button>Search</button></form>
<article class="entry" data-main="1"><header data-main="0"><a href="/me">by me</a></header><h2>A walk</h2><p>Short.</p><p>We left at dawn and came back when it was dark again.</p>
<p><i>To be continued.</i></p><div class="related" data-main="0"><a href="/w1">Another walk</a><a href="/w2">A swim</a></div><footer data-main="0"><a href="/tags">tags</a></footer></article>
<footer><p>Thanks for reading.</p></footer></body>""",
    """<body><p data-main="1">Plain pages have no frame at all, only paragraphs with text in them.</p><p data-main="1">Like this one.</p><h2 data-main="1">End</h2></body>""",
    """<body data-main="0"><main data-main="1"><h1>Opening hours</h1><p>The library opens at nine.</p><p>It closes at six, and on Fridays at eight.</p>
<form data-main="0"><p>Ask a question:</p><div><p>Name and address</p></div><input><p>We answer within a day.</p></form><p>Children are welcome.</p>
<div class="notice" data-main="0"><p>Closed on public holidays.</p><p>Use the side door.</p></div><aside data-main="0"><p>See also our other branches.</p></aside>
<div class="comments" data-main="0"><p>Very friendly people.</p><p>Too cold in winter.</p><div class="reply"><p>Not any more!</p></div></div></main></body>""",
    """<body data-main="0"><article data-main="1"><h2>Night trains</h2><p>Three new lines start in December.</p><p><b>Tickets</b> go on sale in autumn.</p>
<h3>Routes</h3><p>All of them cross the Alps.</p><p>One goes on to the sea.</p><form data-main="0"><p>Get news by mail</p><p>No spam, ever.</p><input></form>
<section id="comments" data-main="0"><p>At last.</p><p>And the price?</p><p>I will take the bus.</p></section></article><footer><p>Printed on paper</p></footer></body>""",
)
