"""Gazetteers for the PII labelers. All entries are lowercase."""


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and family names in English, French, German and Spanish.
GIVEN_NAMES = _words("""
    alejandro alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elena elizabeth
    emily emma francisco george hans isabel jacques james jane javier jean jennifer john jose josé joseph juan julia
    jürgen karl klaus laura linda louis lucia lukas manuel maria maría marie mary michael miguel nicolas olivia
    patricia paul peter pierre richard robert sarah sofia sophie stefan susan thomas ursula william wolfgang
""")
FAMILY_NAMES = _words("""
    anderson becker bernard brown davis doe dubois dupont durand fernandez fernández fischer garcia garcía gonzalez
    gonzález hoffmann jackson johnson jones laurent leroy lopez lópez martin martinez martínez meyer miller moore
    moreau müller perez pérez rodriguez rodríguez sanchez sánchez schmidt schneider schulz smith taylor thompson
    wagner weber williams wilson
""")

# Capitalised words that indicate a place, company, document or sentence start rather than a person's name.
NAME_STOPWORDS = _words("""
    agreement airport ask association avenue bank call city college company contact corporation county dear der die
    foundation frau general group hello herr hospital inc institute lake les licence license los ltd madame monsieur
    mr mrs ms dr national new north policy public river road saint san school señor south states street the this
    united university
""")

# Street types: English ones follow the name, French and Spanish ones precede it, and German ones are suffixes.
STREET_WORDS = _words("""
    alley ave avenue blvd boulevard close court crescent drive lane place rd road square st street terrace way
    allée chemin impasse quai route rue
    avenida calle camino carrera paseo plaza ronda
""")
STREET_SUFFIXES = (
    "allee",
    "damm",
    "gasse",
    "markt",
    "platz",
    "str",
    "strasse",
    "straße",
    "ufer",
    "weg",
)

# Role-based mailbox names, and the TLDs of most personal email addresses.
ROLE_MAILBOXES = _words(
    "abuse admin contact help info no-reply noreply postmaster sales support webmaster"
)
EMAIL_TLDS = _words(
    "at au be ca ch co com de edu es eu fr gov io it mx net nl org uk us"
)

# Prefixes for the major card networks, the most common country calling codes, and IBAN countries.
CARD_PREFIXES = (
    "22",
    "23",
    "24",
    "25",
    "26",
    "27",
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6",
)
CALLING_CODES = ("+1", "+2", "+3", "+4", "+5", "+61", "+7", "+81", "+82", "+86", "+9")
IBAN_COUNTRIES = _words("at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se")

# Context words that signal each PII type, and negative cues that signal a non-PII number.
CUES = {
    "email": _words("contact correo courriel email mail reach write"),
    "ip": _words("client connected host ip login visitor"),
    "card": _words(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _words("call cell fax handy mobile phone tel telefon teléfono téléphone"),
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account bank compte cuenta iban konto transfer"),
    "name": _words("""
        according ask author by called cher chère colleague contact dear director doctor dr estimada estimado frau
        friend hello herr hi interviewed liebe lieber madame manager met mme monsieur mr mrs ms name named patient prof
        regards said says señor señora signed sincerely spoke sr sra thank thanks told
    """),
    "address": _words("""
        address adresse anschrift deliver dirección domicilio habite lived lives living moved resides send ship vive
        wohnt
    """),
}
NEGATIVE_CUES = _words(
    "build chapter invoice isbn item model order part release section serial sku tracking version"
)

# Words that follow a person's name, and words that precede the name of a place or thing.
WORDS_AFTER_PERSON = _words("""
    added aged agreed answered asked believes born called died dijo dit explained joined lived lives married met née
    noted quien replied retired sagte said says schrieb sent signed spoke thinks told who whose worked works wrote
""")
WORDS_BEFORE_NON_PERSON = _words(
    "a an at das dem der die el en im in la le les near our the this"
)
