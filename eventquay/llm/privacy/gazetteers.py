"""Lookup lists used by the labelers. Words are lowercase."""

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andrea anna antonio barbara camille carlos carmen charles claire daniel david
    elizabeth emily emma francisco hans isabel jacques james jane javier jean jennifer john jose
    josé joseph juan julia jürgen klaus laura linda louis lucia manuel maria marie maría mary
    michael michel monika nathalie patricia paul peter philippe pierre richard robert sabine sarah
    sophie stefan susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown davis doe dubois dupont durand fernandez fernández fischer
    garcia garcía gonzalez gonzález hernandez hoffmann jackson johnson jones laurent lee leroy lopez
    lópez martin martinez martínez meyer miller moore moreau müller perez petit pérez rodriguez
    rodríguez sanchez schmidt schneider schulz smith sánchez taylor thompson wagner weber white
    williams wilson""".split()
)

# Street name suffixes.
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way".split()
)

# Common top-level domains.
DOMAIN_ENDINGS = frozenset(
    "at ca ch com de edu es eu fr gov info io it net nl org uk us".split()
)

# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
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
    "6011",
    "62",
    "65",
)

# Calling codes of populous countries.
CALLING_CODES = (
    "+1",
    "+7",
    "+33",
    "+34",
    "+39",
    "+44",
    "+49",
    "+52",
    "+55",
    "+81",
    "+86",
    "+91",
)

# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Words that indicate a place, an organisation, a document or a non-personal mailbox.
IMPERSONAL_WORDS = frozenset(
    """association avenue bank city college commons company corporation county department foundation
    inc institute lake licence license ltd new noreply public republic river road school states
    street the united university version""".split()
)

# Context keywords that typically precede each kind of PII.
CUES = {
    "email": frozenset(
        "contact correo courriel email kontakt mail mailto write".split()
    ),
    "ip": frozenset("client host ip login server".split()),
    "card": frozenset(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset("call fax mobile phone tel telefon teléfono téléphone".split()),
    "ssn": frozenset("security social ssn taxpayer".split()),
    "secret": frozenset("apikey auth bearer key passwd password secret token".split()),
    "name": frozenset(
        "dr frau herr madame monsieur mr mrs ms name prof señor signed".split()
    ),
    "address": frozenset(
        "address adresse deliver dirección lives resides ship".split()
    ),
}

# Context keywords that typically precede non-PII values with a similar format.
NEGATIVE_CUES = frozenset(
    "build checksum commit doi hash invoice isbn order release serial sha tracking version".split()
)
