"""A small table of labelled addresses, from which the URL filter learns when it has no better one.

Unwanted are adult sites, gambling, advertising servers, pirated software and
films, and spam for medicines, loans and imitations.  Most addresses are made up
after the pattern of real ones.  Hosts under ``example`` stand in both lists,
so that only the names before them tell.  Some unwanted pages lie on ordinary hosts, as
they do after a break-in, and some ordinary pages speak of unwanted things.
"""

UNWANTED = """
https://www.bet365.com/
https://www.pokerstars.com/poker/games/
https://www.888casino.com/online-slots/
https://www.williamhill.com/betting/football
https://sports.ladbrokes.com/en-gb/betting/
https://www.royalspin-casino.com/free-spins
https://luckyjackpots.net/slots/mega-jackpot
https://www.vegas-slots-online.com/no-deposit-bonus/
https://bestcasinobonus.org/casino/welcome-bonus
https://online-roulette24.com/live-roulette
https://blackjackpro.net/play-blackjack-online
https://www.betting-tips-today.com/sure-bets/
https://sportbet77.com/register?ref=a77
https://slot-gacor88.xyz/daftar
https://judi-poker-online.club/agen-judi
https://bingo-lotto-win.com/lottery/tickets
http://river-view.example.org/wp-content/casino/online-casino-bonus.html
http://oldchapel.example.com/images/slots/free-slots-no-deposit.php
https://www.pornhub.com/video/search?search=teen
https://www.xvideos.com/video/best
https://hot-milfs-porn.net/xxx/free-porn-videos
https://freesexcams.tv/live-sex
https://www.sexchat-girls.com/webcam/nude
https://www.nudecams-live.com/cams/female
https://adultfriends-dating.com/hookup/tonight
https://escort-ladies.net/escorts/city
https://xxxtube-hd.com/xxx/videos
https://hentai-porn-comics.net/hentai/
https://erotic-massage-girls.com/erotic/
https://singles-hookup-now.com/sex-dating
http://garden-club.example.net/blog/xxx-porn-movies.html
https://ad.doubleclick.net/ddm/trackclk/N1
https://adserver.adtech.de/adlink/3
https://ads.pubmatic.com/AdServer/js/
https://cdn.adnxs.com/ads/banner.js
https://track.clickbank-offers.com/aff_c?offer_id=12
https://www.popads.net/popunder/
https://pixel.adtrackers.net/tracking/pixel.gif
https://banner.ads-network.com/banners/468x60
https://click.affiliate-tracker.biz/click?id=9
https://adclick.server-ads.net/adclick/redirect
https://popunder-traffic.biz/buy-traffic
https://thepiratebay.org/torrent/search
https://www.1337x.to/torrent/full-movie
https://warez-download.cc/crack/keygen
https://crackedsoftware.net/photoshop-crack-serial-key
https://keygen-serials.com/serial-number/activation
https://free-torrents-movies.xyz/torrents/download
https://123movies-watch.cc/watch-free-movies-online
https://nulled-scripts.biz/nulled/themes
http://www.town-library.example.org/files/windows-activator-crack.html
https://cheap-viagra-online.com/buy-viagra
https://canadian-pharmacy24.net/cialis/buy-cheap-cialis
https://buypillsnow.biz/no-prescription/tramadol
https://rxmeds-discount.com/order-xanax-online
https://www.pharma-pills-express.com/levitra
http://choir.example.net/news/buy-cialis-without-prescription.html
https://fatburn-keto-pills.com/lose-weight-fast
https://fast-payday-loans.net/apply-now
https://quickcash-loan-today.com/bad-credit-loans
https://paydayloansnow.biz/instant-cash-advance
https://get-rich-crypto.biz/double-your-bitcoin
https://bitcoin-profit-bot.com/earn-money-fast
https://forex-signals-win.com/guaranteed-profit
https://free-iphone-winner.xyz/claim-your-prize
https://gift-card-generator.club/free-gift-cards
https://you-won-prize.info/claim-prize/now
https://replica-watches-shop.com/rolex-replica
https://cheap-replica-bags.net/replica-handbags
https://secure-paypal-login.account-verify.xyz/login.php
https://appleid-verify-account.info/signin/confirm
https://bank-account-update.club/verify/login
https://www.casino.example.com/en/12
https://ads.example.com/en/31.html
https://ad-tracker.example.net/fr/9
https://www.free-betting.example.org/de/31?page=2
https://slots-casino.example.org/fr/3?page=2
https://best-casino.example.net/culture/history.html
https://poker.example.com/es/44#top
https://porn.example.net/de/7.html
https://xxx-cams.example.org/en/80
https://cheap-pills.example.net/science/news
https://choir.example.org/en/viagra-online.html
https://school.example.com/de/cheap-pills.html
https://library.example.net/en/casino-bonus/12
"""

ORDINARY = """
https://en.wikipedia.org/wiki/Gambling
https://de.wikipedia.org/wiki/Fluss
https://fr.wikipedia.org/wiki/Cath%C3%A9drale
https://www.bbc.co.uk/news/world-europe-57201
https://www.theguardian.com/environment/2021/may/04/rivers
https://www.nytimes.com/2020/06/11/science/oceans.html
https://www.reuters.com/business/energy/
https://www.spiegel.de/wissenschaft/natur/
https://www.lemonde.fr/planete/article/2022/01/12/
https://elpais.com/cultura/2021-03-04/
https://www.nature.com/articles/s41586-020-2649
https://arxiv.org/abs/1706.03762
https://pubmed.ncbi.nlm.nih.gov/31452104/
https://www.nhs.uk/conditions/asthma/treatment/
https://www.who.int/news-room/fact-sheets/detail/malaria
https://www.cdc.gov/flu/prevent/index.html
https://www.gov.uk/renew-driving-licence
https://www.europarl.europa.eu/committees/en/
https://www.loc.gov/collections/maps/
https://www.federalreserve.gov/releases/consumer-credit/
https://www.ecb.europa.eu/stats/bank-lending/loans
https://www.worldbank.org/en/topic/debt/statistics
https://www.deutschebahn.com/de/fahrplan
https://www.met.ie/forecasts/dublin
https://www.nasa.gov/missions/webb/
https://www.stanford.edu/academics/courses
https://www.ox.ac.uk/admissions/undergraduate
https://ocw.mit.edu/courses/mathematics/
https://www.khanacademy.org/math/algebra
https://www.essex.ac.uk/departments/history
https://www.sussex.ac.uk/library/opening-hours
https://stackoverflow.com/questions/11227809/sorted-array
https://github.com/python/cpython/issues/120
https://docs.python.org/3/library/re.html
https://spark.apache.org/docs/latest/sql-programming-guide.html
https://developer.mozilla.org/en-US/docs/Web/HTML
https://www.postgresql.org/docs/current/indexes.html
https://kubernetes.io/docs/concepts/workloads/
https://www.gutenberg.org/ebooks/1342
https://www.goodreads.com/book/show/1885
https://www.britannica.com/animal/otter
https://www.nationalgeographic.com/animals/mammals/
https://www.allrecipes.com/recipe/21014/pancakes/
https://www.bonappetit.com/recipe/bread
https://cooking.smith-family.com/recipes/apple-pie
https://www.chefkoch.de/rezepte/kartoffelsuppe.html
https://www.marmiton.org/recettes/tarte-aux-pommes
https://www.tripadvisor.com/Attractions-Lisbon
https://www.lonelyplanet.com/norway/bergen
https://www.hiking-norway.com/trails/fjord-walks
https://www.imdb.com/title/tt0068646/reviews
https://www.metmuseum.org/art/collection
https://www.tate.org.uk/art/artists/turner
https://www.gardenersworld.com/plants/grow-tomatoes/
https://www.rhs.org.uk/advice/pruning-roses
https://www.ikea.com/de/de/cat/regale/
https://www.etsy.com/listing/81200/wool-scarf
https://www.bicycle-repair-shop.com/services/brakes
https://www.corner-bakery.net/menu/bread
https://www.greenfield-school.org/parents/term-dates
https://www.oaktown.gov/council/meetings/minutes
https://www.riverside-church.org/events/choir
https://www.harbour-museum.org/exhibitions/ships
https://www.espn.com/soccer/report/game/
https://www.skysports.com/football/fixtures
https://www.chess.com/openings/sicilian-defense
https://www.boardgamegeek.com/boardgame/13/catan
https://blog.mountain-diary.com/2019/08/first-snow.html
https://anna-writes.blogspot.com/2014/05/spring.html
https://photos.coastal-walks.net/albums/sunsets
https://www.camera-club.org/competitions/landscape
https://www.campsites-wales.co.uk/camping/lakes
https://forum.woodworking-talk.com/threads/oak-table.4411/
https://www.mumsnet.com/talk/sleep/baby-wakes
https://medium.com/@dataengineer/partitioning-tables
https://news.ycombinator.com/item?id=212010
https://www.reddit.com/r/askscience/comments/
https://www.quora.com/Why-is-the-sky-blue
https://www.law.cornell.edu/uscode/text/17/107
https://www.legislation.gov.uk/ukpga/2005/19/contents
https://www.supremecourt.gov/opinions/slipopinion/
https://www.ilo.org/global/statistics/wages
https://www.unesco.org/en/world-heritage
https://www.redcross.org/give-blood.html
https://www.aclu.org/news/privacy-technology
https://www.consumerreports.org/cars/tires/
https://www.autocar.co.uk/car-review/volvo
https://www.weather.com/weather/tenday/
https://www.openstreetmap.org/way/44210
https://www.archive.org/details/texts
https://www.jstor.org/stable/27640
https://www.plannedparenthood.org/learn/sex-education
https://www.gamblersanonymous.org/help/meetings
https://www.drugs.com/monograph/ibuprofen.html
https://m.example.com/en/120
https://www.example.net/de/a.html
https://blog.example.org/fr/77?page=2
https://example.com/es/918#top
https://www.example.com/en/521/
https://blog.example.net/en/625.html
https://www.northern.example.net/en/381
https://thistle.example.org/fr/414#top
https://m.weather.example.com/en/210?page=2
https://blog.station.example.com/de/552
http://m.theatre.example.net/es/918.html
https://heron.example.org/culture/history.html
https://bakery.example.com/en/recipes/12
https://school.example.net/science/experiments.html
https://lantern.example.net/de/638/
https://www.feather.example.com/fr/61/
https://that-other-thing.example.net/en/15
https://m.thirteenth.example.org/de/208.html
https://rather.example.org/en/4071?page=2
https://choir.example.org/history/paper.html
https://river.example.com/en/maps-and-walks
http://www.tithebarn.example.com/en/722
"""
