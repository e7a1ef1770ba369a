"""Lexicons of words that commonly appear in or just before PII."""

GIVEN_NAMES = """
Ahmed Alice Ana Anna Carlos Carmen Claire Daniel David Elena Elizabeth Emily Emma Fatima Hans
Ivan James Jane Jean Jennifer John Jose Juan Julia Klaus Laura Linda Lucas Luis Maria Marie Mark
Mary Michael Mohammed Olga Omar Patricia Paul Peter Pierre Priya Robert Sarah Sofia Susan Thomas
Wei William Yuki
""".split()

FAMILY_NAMES = """
Anderson Bernard Brown Chen Davis Doe Dubois Fernandez Fischer Garcia Gonzalez Ivanov Jackson
Johnson Jones Khan Kim Lee Lopez Martin Martinez Meyer Miller Moore Moreau Müller Nguyen Patel
Rodriguez Rossi Sanchez Schmidt Schneider Silva Singh Smith Tanaka Taylor Wang Weber White Wilson
""".split()

TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora".split()

STREET_SUFFIXES = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
    "St",
    "Ave",
    "Rd",
)

MONTHS = """
January February March April May June July August September October November December
""".split()

# Cue phrases that often immediately precede each entity kind.
CUES = {
    "email": ("email: ", "write to ", "contact ", "mail me at "),
    "ip": ("IP address ", "from host ", "ip: "),
    "card": ("card number ", "paid with ", "Visa "),
    "phone": ("phone: ", "call ", "call me at ", "Tel. ", "fax "),
    "name": (
        "my name is ",
        "Dear ",
        "signed by ",
        "Name: ",
        "Mr. ",
        "Mrs. ",
        "Dr. ",
        "Frau ",
    ),
    "address": ("lives at ", "address: ", "ship to "),
    "birth_date": ("born on ", "born ", "date of birth: ", "DOB: "),
    "national_id": ("SSN ", "SSN: ", "social security number "),
    "iban": ("IBAN ", "IBAN: ", "account "),
    "secret": tuple(
        word + separator
        for word in ("password", "token", "api_key", "secret")
        for separator in ("=", ": ", " = ", ' = "')
    ),
}

# Individual cue words that are enough to indicate which entity kind follows.
CUE_WORDS = {
    "email": ("email", "e-mail", "mail"),
    "card": ("card", "visa", "mastercard"),
    "phone": ("phone", "telephone", "tel", "mobile", "call", "fax"),
    "name": ("name", "dear", "signed", *TITLES),
    "birth_date": ("born", "birth", "birthday", "dob"),
    "national_id": ("ssn", "security"),
    "iban": ("iban", "account"),
    "secret": ("password", "token", "api_key", "secret"),
}
