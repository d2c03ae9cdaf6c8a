"""Built-in user agent rules, used when a job has no rule table.

The patterns match vendors' product tokens in user agent strings, and the labels are the standard
family names in web analytics. Specific rules come first, because nearly every browser also
identifies itself as Chrome or Safari. Unlisted crawlers and tools are labelled with their own
product token.
"""

from viewmart.functions.agents import AgentRules, Rule

_CRAWLER_RULES = (
    Rule(
        r"(Googlebot(?:-Image|-Mobile|-News|-Video)?|AdsBot-Google|Mediapartners-Google)"
    ),
    Rule(r"facebookexternalhit/", "FacebookBot"),
    Rule(r"(BingPreview|Yahoo! Slurp|ia_archiver)"),
    Rule(
        r"(?:^|[ (;])([A-Za-z][\w-]{0,50}(?i:bot|spider|crawler))(?:/|; (?:\+|http)|$)"
    ),
)

_APP_RULES = (
    Rule(r"FBAN/Messenger|FB_IAB/(?:MESSENGER|Orca)", "Facebook Messenger"),
    Rule(r"FBAN/|FBAV/|FB_IAB/", "Facebook"),
    Rule(r"(Instagram|Pinterest|Snapchat|Flipboard|WhatsApp)[ /]"),
    Rule(r"Twitter(?: for |Android)", "Twitter"),
    Rule(r"\bLine/", "LINE"),
    Rule(r"\bGSA/", "Google"),
    Rule(r"(Thunderbird|Electron|PhantomJS|HeadlessChrome)/"),
    Rule(r"Microsoft Outlook|MSOffice", "Outlook"),
)

_BRANDED_BROWSER_RULES = (
    Rule(r"EdgA/|EdgiOS/|Windows Phone.*Edge/", "Edge Mobile"),
    Rule(r"Edge?/", "Edge"),
    Rule(r"Opera Mini|OPiOS/", "Opera Mini"),
    Rule(r"Opera Mobi|Mobile Safari.*OPR/", "Opera Mobile"),
    Rule(r"OPR/|Opera[ /]", "Opera"),
    Rule(r"SamsungBrowser/", "Samsung Internet"),
    Rule(r"YaBrowser/", "Yandex Browser"),
    Rule(r"UC ?Browser|UCWEB", "UC Browser"),
    Rule(r"MQQBrowser/", "QQ Browser Mobile"),
    Rule(r"QQBrowser/", "QQ Browser"),
    Rule(r"coc_coc_browser/", "Coc Coc"),
    Rule(r"Silk/", "Amazon Silk"),
    Rule(r"Mobile.*DuckDuckGo/", "DuckDuckGo Mobile"),
    Rule(r"PaleMoon/", "Pale Moon"),
    Rule(r"(Vivaldi|Brave|Whale|Maxthon|Puffin|MiuiBrowser|Chromium)[ /]"),
    Rule(r"(SeaMonkey|Waterfox|Iceweasel|Epiphany|Konqueror|Midori)/"),
)

_MAJOR_BROWSER_RULES = (
    Rule(r"IEMobile", "IE Mobile"),
    Rule(r"MSIE |Trident/", "IE"),
    Rule(r"FxiOS/", "Firefox iOS"),
    Rule(r"(?:Mobile|Tablet);.*Firefox/", "Firefox Mobile"),
    Rule(r"Firefox/", "Firefox"),
    Rule(r"CriOS/", "Chrome Mobile iOS"),
    Rule(r"; wv\).*Chrome/|Version/.*Chrome/", "Chrome Mobile WebView"),
    Rule(r"Chrome/.* Mobile", "Chrome Mobile"),
    Rule(r"Chrome/", "Chrome"),
    Rule(r"(?:BB10|BlackBerry|PlayBook).*AppleWebKit", "BlackBerry WebKit"),
    Rule(r"Android [0-9]", "Android"),
    Rule(r"(?:iPhone|iPad|iPod).*Version/.*Safari", "Mobile Safari"),
    Rule(r"(?:iPhone|iPad|iPod).*AppleWebKit", "Mobile Safari UI/WKWebView"),
    Rule(r"Safari/", "Safari"),
    Rule(r"Macintosh.*AppleWebKit/[0-9.]+ \(KHTML, like Gecko\)$", "Apple Mail"),
)

_HTTP_CLIENT_RULES = (
    Rule(r"python-requests/", "Python Requests"),
    Rule(
        r"^(curl|Wget|okhttp|axios|Java|Go-http-client|Apache-HttpClient|Python-urllib|Scrapy)/"
    ),
    Rule(r"^(Lynx|w3m|PostmanRuntime|libwww-perl)/"),
)

_OS_RULES = (
    Rule(r"Windows Phone", "Windows Phone"),
    Rule(r"Windows", "Windows"),
    Rule(r"KAIOS", "KaiOS"),
    Rule(r"CrKey", "Chromecast"),
    Rule(r"(Tizen|Sailfish|Android|tvOS|Roku)"),
    Rule(r"iPhone|iPad|iPod|\biOS\b", "iOS"),
    Rule(r"CrOS", "Chrome OS"),
    Rule(r"Mac OS X", "Mac OS X"),
    Rule(r"BB10|BlackBerry", "BlackBerry OS"),
    Rule(r"Symbian|SymbOS", "Symbian OS"),
    Rule(r"SunOS", "Solaris"),
    Rule(
        r"(Ubuntu|Fedora|Debian|CentOS|Red Hat|Linux Mint|FreeBSD|OpenBSD|NetBSD|webOS)"
    ),
    Rule(r"Linux", "Linux"),
)

BUILT_IN_RULES = AgentRules(
    browser=_CRAWLER_RULES
    + _APP_RULES
    + _BRANDED_BROWSER_RULES
    + _MAJOR_BROWSER_RULES
    + _HTTP_CLIENT_RULES,
    os=_OS_RULES,
)
