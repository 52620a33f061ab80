"""Default tech-title rule that seeds a new lake. Once seeded, `title_rules` is authoritative."""

from firstrung.functions.title_rule import EXCLUDE, INCLUDE, Keyword

# Keywords that include a title, grouped by role family.
_INCLUDE_KEYWORDS = {
    "web": (
        "frontend",
        "front-end",
        "front end",
        "react",
        "vue",
        "angular",
        "javascript",
        "typescript",
        "full stack",
        "fullstack",
        "web developer",
        "web engineer",
        "ui engineer",
        "ui developer",
        "email developer",
    ),
    "backend": (
        "backend engineer",
        "back-end engineer",
        "back end engineer",
        "backend developer",
        "back-end developer",
        "back end developer",
    ),
    "software": ("software engineer", "software developer"),
    "cloud": (
        "devops",
        "cloud engineer",
        "cloud developer",
        "site reliability",
        "infrastructure engineer",
        "platform engineer",
    ),
    "language": (
        "python developer",
        "python engineer",
        "dotnet",
        ".net developer",
        ".net engineer",
        "ruby",
        "php developer",
        "php engineer",
        "golang",
        "go developer",
        "scala developer",
        "kotlin developer",
        "flutter developer",
        "react native",
    ),
    "mobile": (
        "ios developer",
        "ios engineer",
        "android developer",
        "android engineer",
        "mobile developer",
        "mobile engineer",
    ),
    "data": (
        "data engineer",
        "database developer",
        "database engineer",
        "database administrator",
    ),
    "ai": ("machine learning engineer", "ml engineer", "ai engineer"),
    "application": (
        "application developer",
        "application engineer",
        "api developer",
        "api engineer",
        "salesforce developer",
        "salesforce engineer",
    ),
    "junior": (
        "junior developer",
        "junior engineer",
        "junior software",
        "associate developer",
        "associate engineer",
        "associate software",
    ),
}

# Keywords that exclude a title, overriding any include. The spaces around 'java' are significant.
_EXCLUDE_KEYWORDS = {
    "non_software": (
        "embedded",
        "firmware",
        "hardware",
        "java ",
        " java",
        "editor",
        "manager",
        "test",
        "qa",
        "sales",
        "mechanical",
        "electrical",
        "civil",
        "structural",
        "chemical",
        "manufacturing",
        "network",
    ),
}

DEFAULT_KEYWORDS = tuple(
    Keyword(keyword, effect, family)
    for effect, families in ((INCLUDE, _INCLUDE_KEYWORDS), (EXCLUDE, _EXCLUDE_KEYWORDS))
    for family, keywords in families.items()
    for keyword in keywords
)
