"""Made-up pages whose text blocks are labelled, to learn what belongs to an article.

One block a line: ``+`` for the article's text, ``-`` for everything else.
Pages are separated by blank lines.
"""

PAGES = """
- <nav><ul><li><a href="/">Home</a></li>
- <li><a href="/news">News</a></li>
- <li><a href="/sport">Sport and leisure</a></li></ul></nav>
- <div class="ad">Fresh bread every morning, now also in your street.</div>
+ <article><h1>Storm closes the harbour</h1>
+ <p>Heavy winds kept all ferries in the harbour on Monday, and the pilots do not expect to sail before Wednesday noon.</p>
+ <p>Nobody was hurt.</p>
+ <p>The town opened two schools for travellers. Read the <a href="/r">full report of the harbour office</a>.</p>
+ <p>Rain.</p></article>
- <footer>&copy; The Harbour Post. All rights reserved, reprints need our written permission, which takes two days.</footer>

- <header><div class="logo">Garden Letters</div>
- <p>Letters from people who dig, sow and wait, every week since the long winter.</p></header>
- <div class="cookie-notice">We use cookies to remember your choices and to count our visitors. You can refuse them at any time.</div>
+ <main><h1>When to cut roses</h1>
+ <p>Wait until the forsythia blooms. Cut above an outward bud, at a slant, and take away whatever is dead or thin.</p>
+ <h2>Climbing roses</h2>
+ <p>Leave the long shoots and tie them down flat.</p>
+ <p><a href="/table">A table of all sorts</a></p>
+ <p>Climbers flower on the wood of last year, so a hard cut in spring costs a whole summer of flowers.</p>
- <section class="comments"><h3>Comments</h3>
- <p>I have cut mine in autumn for thirty years and they have never complained, so I wonder whether the date matters at all.</p>
- <p>Thank you!</p></section></main>
- <aside><h3>Most read</h3>
- <p>Our editor explains in six short steps how to build a compost heap that does not smell.</p></aside>

- <div><a href="/">Start</a> <a href="/map">Map</a> <a href="/help">Help</a></div>
- <div><a href="/login">Sign in</a></div>
+ <div><h1>The last lamp lighter</h1></div>
+ <div>He begins at the bridge when the bells ring six, and an hour later the old town glows as it did two hundred years ago.</div>
+ <div>There are ninety lamps on his round, and he knows which of them smoke, which of them leak, and which were broken by boys.</div>
+ <div>He is the last one.</div>
+ <div>The council has promised to keep the gas for ten more years, although every lamp costs as much as a small car to run.</div>
- <div><a href="/1">Bridge repairs begin</a></div>
- <div><a href="/2">Six new trams for the north line</a></div>
- <div>Imprint</div>
- <div><a href="/privacy">Privacy</a> <a href="/terms">Terms of use</a></div>

- <table><tr><td><a href="/a">Recipes</a></td><td><a href="/b">Wine</a></td></tr></table>
- <p>Site of the year</p>
- <p><a href="/c">Cakes</a> | <a href="/d">Soups</a></p>
+ <p>Barley soup needs time. Soak the barley overnight, and let the bones simmer for three hours before anything else goes in.</p>
+ <p>Then add carrots, leek and celery, cut as small as the barley, and cook them until they are soft but still have some bite.</p>
+ <p>Serve hot.</p>
+ <p>What is left tastes even better the next day, when the barley has taken up the broth; thin it with a little water then.</p>
- <p>Page 1 of 3</p>
- <p><a href="/2">Next page</a></p>
- <p>Contact</p>

- <div id="menu"><a href="/x">Topics</a></div>
+ <div class="post-content"><h2>Why the lake is green</h2>
+ <p>Algae.</p>
+ <p>They grow when warm water meets fertiliser from the fields, and both came early this year.</p>
+ <ul><li>Keep dogs out of the water.</li>
+ <li>Do not swim near the reeds.</li></ul></div>
- <div class="newsletter"><form><p>Get our letter every Friday, free of charge, with the best pictures of the week.</p></form></div>
- <div class="share">Share this</div>
- <div class="related"><p>Also interesting: how the lake froze over three winters in a row and what the fishermen did.</p></div>

+ <article><p>Short note: the library stays closed on Friday.</p></article>
- <form><p>Search the catalogue by author, title or year of print.</p></form>

+ <article><ul><li><a href="/p1">All about bees</a></li>
+ <li><a href="/p2">All about wasps</a></li></ul>
+ <p>See also:</p>
+ <p><a href="/p3">All about ants</a></p>
+ <p>Bees fly from ten degrees on, wasps from fifteen.</p>
+ <p>Ants do not mind.</p></article>
- <p>Printed on paper from our own woods.</p>
- <p><a href="/top">Back to top</a></p>

- <div>The Valley Gazette</div>
- <div><a href="/">Home</a></div>
+ <div><h1>Three bridges for one river</h1>
+ <p>The first bridge was made of boats, and every spring the ice took it away with whatever happened to be crossing.</p>
+ <p>Then came stone.</p>
+ <p>The second one stood for three hundred years, carried two armies and a circus, and fell on a quiet Sunday without any warning.</p></div>
- <div>Copyright 1998</div>
- <div>Made in the valley</div>

- <p><a href="/i">Index</a></p>
+ <h2>Mending a kettle</h2>
+ <p>Clean the hole until the metal shines, warm the kettle slowly, and let the solder run in from the inside, never from the outside.</p>
+ <p>Let it cool.</p>
+ <p>Fill it with cold water and leave it standing overnight on a sheet of paper, which shows even the smallest leak in the morning.</p>
- <p>Last change: May</p>
- <p>Visitors: 1204</p>
"""
