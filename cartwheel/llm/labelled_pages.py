"""A small labelled table: pages made up for training, one block to a line.

A line starts with + if its block belongs to the main text and with - if not.
An empty line ends a page.
"""

PAGES = """\
-<body><nav><ul><li><a href="/">Home</a></li>
-<li><a href="/news">News</a></li>
-<li><a href="/about">About us</a></li></ul></nav>
-<div class="ad">Buy two garden chairs and get the third one for free this week only.</div>
+<article><h1>Storm closes the coast road</h1>
+<p>The coast road will stay closed until Friday after the storm washed away about forty metres of it on Monday night.</p>
+<p>Nobody was hurt.</p>
+<p>Workers began to clear the stones in the morning, and the mayor said that <a href="/bus">buses</a> would take the upper road.</p>
+<p>More soon.</p></article>
-<footer>&copy; The Coast Paper. All rights reserved.</footer>

-<header><p>The Daily Bread</p></header>
-<div class="cookie-notice">We use cookies to make this site better for you. By going on you agree to this.</div>
+<main><h2>Sourdough in three days</h2>
+<ul><li>500 g flour</li>
+<li>350 g water</li>
+<li>10 g salt</li></ul>
+<p>Mix the flour with the water and leave it for an hour, then add the salt and the starter and fold the dough four times.</p>
+<p>Bake.</p></main>
-<section id="comments"><p>I tried this on Sunday and it came out very well, although my oven is a little too hot for it.</p>
-<p>Thanks!</p></section>
-<aside><p>Our baker has written about bread for twenty years and lives in the hills with two dogs and a mill.</p></aside>

-<div><a href="/">Start</a> <a href="/map">Map</a> <a href="/contact">Contact</a></div>
+<div><p>The old mill stands at the end of the valley, where the river leaves the wood and turns to the south.</p>
+<p>It was built in 1790 and ground corn for six villages until the railway came and flour from the city was cheaper.</p>
+<p>Since then it has been a school, a barn and a home, and in the last war it was a hospital for some months.</p></div>
-<div><a href="/next">Next page</a></div>
-<div>Imprint</div>

-<div>Log in</div>
-<div><a href="/a">Shoes</a> <a href="/b">Hats</a> <a href="/c">Coats</a> <a href="/d">Gloves</a></div>
+<div>This coat keeps out wind and rain and weighs less than a pound, so that it fits into any bag that you take along.</div>
+<div>It comes in four colours and is made from old fishing nets, which are washed, melted and spun in a small works nearby.</div>
-<div><a href="/r1">People who bought this coat also looked at these warm winter boots for children</a></div>
-<div>All prices include tax</div>

-<form><p>Search the archive by word, year or author and press the button to see what we have found for you.</p></form>
+<article><p>Bees see colours that we do not.</p>
+<p>Yes.</p>
+<p>To a bee, many white flowers have a dark centre, which shows where the nectar is, as airfields show their runways.</p>
+<blockquote>We were surprised.</blockquote>
+<p><a href="/study">The whole study</a></p>
-<footer>Filed under nature</footer></article>
-<div class="related"><p>Why do wasps come to the table in August and not in May? We have asked three people who know.</p></div>

-<header><h1>Valley Walks</h1></header>
+<article><h1>Ten walks for a wet day</h1>
+<p><a href="/w1">The lake path</a></p>
+<p>Flat, short and mostly under trees.</p>
+<p><a href="/w2">The monks' stairs</a></p>
+<p>Steep.</p>
-<div class="advert">Boots that stay dry for ten years or your money back, now in all our shops in the valley and in town.</div>
-<nav><a href="/p2">Page two</a></nav>
+<p><a href="/w3">The salt road</a></p>
+<p>Take a lamp for the tunnel, which is four hundred metres long and has no light at all since the mine was closed.</p>
-<form>Send me a new walk every week.</form>
-<div class="newsletter">Every Friday we write to nine thousand walkers about paths, huts and the weather of the next days.</div>
-<aside>Huts are closed in November.</aside>
-<div class="comments"><p>The stairs were icy when we went there in March, so take poles with you and start after ten.</p>
-<p>Lovely!</p></div></article>
-<footer><p>Valley Walks is run by volunteers, who mark and mend two hundred miles of paths each year without pay.</p></footer>

-<div class="navbar">Shop</div>
-<div class="login">Sign in to see your orders, your lists and the things that you have looked at in the last thirty days.</div>
+<div><p>A clock that is wound every day runs more evenly than one that is wound once a week, since its spring stays tight.</p>
+<p>Wind it in the morning, always at the same hour, and stop when you feel that the spring no longer gives way to you.</p></div>
-<div class="share">Share</div>
-<div class="popup">Wait! Before you leave, have a look at our clocks for children, which are on sale until the end of the month.</div>
-<div>Terms</div>

-<div class="content no-sidebar"><nav>Home</nav>
+<article><h1>How to sharpen a plane</h1>
+<p>Lay the iron flat on a wet stone and draw it back and forth until the whole edge shines and a thin burr can be felt.</p>
+<p>Turn it over.</p></article>
-<div class="sidebar">Stones, irons and planes from our own shop</div></div>

-<div class="page with-sidebar"><div class="sidebar">Tides and winds for the week</div>
+<div><p>The ferry to the outer islands sails twice a day in summer and once in winter, unless the wind is stronger than eight.</p>
+<p>Tickets are sold on board, and bicycles travel free as long as there is room for them on the lower deck behind the cars.</p></div></div>

-<div class="top"><a href="/">Harbour News</a></div>
+<div class="story"><h1>New crane for the old harbour</h1>
+<p>By our reporter</p>
+<p>It arrived at dawn.</p>
+<p>The crane is sixty metres high.</p>
+<p>Three tugs pulled it in.</p>
+<p>Fishermen had waited since four in the morning to see it pass the lighthouse, and some had brought their children.</p>
+<p>"It looks like a giraffe," said one of them.</p>
+<h2>What it costs</h2>
+<p>Nine million.</p>
+<p>The town pays half of it, and the rest comes from a fund for ports that lost their ferries when the bridge was built.</p>
+<p>Work starts in May.</p></div>
-<div class="comments"><p>I remember the old crane very well, since my father drove it for thirty years and took me up there once in a while.</p>
-<p>Nine million for a crane that will stand still for most of the year is too much, if you ask anybody who lives here.</p>
-<p>Can one visit it, and is there a lift, or does one have to climb all the stairs to the cabin at the top?</p></div>
-<div><a href="/legal">Legal</a></div>

-<div><a href="/">Home</a> <a href="/recipes">Recipes</a></div>
+<h1>Soup from leftover bread</h1>
+<p>Cheap, quick and warm.</p>
+<ul><li>Bread</li>
+<li>Two onions</li>
+<li>A litre of stock</li></ul>
+<p>Cut the onions into thin rings and fry them slowly in butter until they are brown, which takes about half an hour.</p>
+<p>Add the stock.</p>
+<p>Put the bread in.</p>
+<p>Let it stand for ten minutes before you serve it with cheese, parsley and a little nutmeg in deep plates.</p>
-<div class="sidebar"><p>We cook with the seasons and buy from farms that we can reach by bicycle, which is why there are no lemons here.</p>
-<p>Our book has ninety soups, forty stews and a chapter about the right pot, and it costs less than a dinner for two.</p>
-<p>Write to us if a recipe does not work in your kitchen, and we will cook it again with you on the telephone.</p></div>
-<div><a href="/soups">More soups</a></div>
-<div>Contact</div>

-<nav><a href="/">Front page</a></nav>
+<article><h1>Why the river turned green</h1>
+<p>It is algae.</p>
+<p>They grow when the water is warm and still, and this July was the driest since people began to write down the rain.</p>
+<p>Dogs should not drink it.</p></article>
-<article class="comment"><p>We saw the same thing at the upper lake last year, and it was gone again within a week after the first storm.</p></article>
-<article class="comment"><p>Our dog drank from it on Sunday and was ill for two days, so please take this seriously and keep yours on a lead.</p></article>
-<article class="comment"><p>The farms upstream spread too much dung, everybody knows it and nobody in the council wants to talk about it.</p></article>

-<div><a href="/">Club</a></div>
-<div><a href="/dates">Dates</a></div>
+<div><h2>Summer party</h2>
+<p>It rained.</p>
+<p>We danced anyway.</p>
+<p>The band played under the roof of the boat house until two, and the last guests went home by boat at sunrise.</p>
+<p>Thank you all!</p></div>
-<div>Members only</div>
-<div><a href="/join">Join us</a></div>
"""
