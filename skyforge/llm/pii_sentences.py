"""Sentence patterns from which the search for personal data learns.

Each group has a kind, beginnings of sentences, shapes of what follows, and whether that is personal.
Every beginning goes with every shape of its group.  All values are random: a shape's symbols stand for
characters of the alphabets in ``SYMBOLS``, anything else for itself.
"""

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = {"#": _DIGITS, "@": _LOWER, "^": _LOWER.upper(), "%": "0123456789abcdef", "*": _DIGITS + _LOWER + _LOWER.upper()}

_PHONE = ["phone ", "call me at ", "call us on ", "Tel. ", "tel: ", "mobile: ", "fax ", "Telefon: ", "unser Telefon ", "Handy ",
          "ruf mich an unter ", "téléphone : ", "appelez le ", "mon portable ", "teléfono ", "llámame al ", "móvil: "]
_ACCOUNT = ["ssn ", "account ", "account: ", "tax id ", "Konto ", "Kontonummer: ", "Steuernummer ", "compte ", "numéro fiscal ",
            "cuenta ", "mi cuenta: "]
_PLAIN = ["and then ", "it was about ", "we have ", "see also ", "und dann ", "etwa ", "es waren ", "et puis ", "environ ", "il y a ",
          "y luego ", "unos ", "hay "]
_COUNTED = ["a total of ", "order ", "on the date ", "isbn ", "page ", "version ", "Bestellung ", "die Summe ", "Datum: ", "commande ",
            "la somme de ", "pedido ", "la fecha ", "página "]
_KEY = ['token = "', "api_key: ", "password=", "Authorization: Bearer ", "my secret ", "access key ", "Passwort: ", "Kennwort ",
        "mot de passe : ", "contraseña: ", "la clave "]
_CODE = ["fixed in commit ", "the md5 sum ", "sha ", "build ", "version ", "im Commit ", "la version "]
_PHONE_SHAPES = ["(###) ###-####", "###-###-####", "0## #######", "0## ########", "0### ######", "0# ## ## ## ##"]

SENTENCES = [
    ("number", _PHONE, [*_PHONE_SHAPES, "###-####", "0##########", "6## ### ###", "9## ## ## ##", "#########", "##########"], 1),
    ("number", _ACCOUNT, ["##########", "########", "###-##-####", "## ### ### ###", "#### #### ##"], 1),
    ("number", _PLAIN, _PHONE_SHAPES, 1),
    ("number", _PLAIN + _COUNTED, ["20##-0#-1#", "19##-1#-2#", "1#.0#.19##", "0#.1#.20##", "0#/1#/20##", "20##0#1#", "#######", "########",
                                   "#########", "1.###.###", "2#.###.###", "3 ### ###", "12# ### ###", "#.#########", "978-#-##-######-#"], 0),
    ("secret", _KEY, ["%" * 40, "%" * 32, "*" * 24, "*" * 40, "^@" + "%" * 18], 1),
    ("secret", _KEY + _PLAIN, ["AKIA" + "^#^^" * 4, "ghp_" + "*" * 36, "sk_live_" + "*" * 24, "AIza" + "*" * 35, "glpat-" + "*" * 20,
                               "xoxb-" + "#" * 12 + "-" + "*" * 24], 1),
    ("secret", _CODE, ["%" * 40, "%" * 32, "%" * 64], 0),
    ("secret", _PLAIN + _CODE + _KEY, ["state-of-the-art-####", "@@@@@@@_@@@@@_@@@@@@@_##", "@@@@@@-@@@@@@@-@@@@-#",
                                       "@@@@@@/@@@@@@@/20##/0#/@@@@@@", "^@@@@@@@-^@@@@@@@@-20##"], 0),
]

_PASSWORD = ["password: ", "password ", "the password is ", "passwd=", "Passwort: ", "Kennwort: ", "das Passwort ist ", "mot de passe : ",
             "mot de passe: ", "le mot de passe est ", "contraseña: ", "la contraseña es ", "clave: ", "token: ", "api_key=", 'secret = "']
_DOCUMENT = ["passport ", "passport: ", "account ", "account number ", "tax id ", "Reisepass ", "Ausweis: ", "Konto Nr. ", "passeport ",
             "compte : ", "pasaporte ", "cuenta ", "DNI ", "NIF: "]
_WORDS = ["@@@@@@", "@@@@@@@@", "@@@@@@@@@@@", "^@@@@@@", "^@@@@@@@@@", "@@@@@-@@@@@", "@@@@@@@-@@@", "https://@@@@@@.org/@@@@@"]

NAMED_SENTENCES = [
    ("credential", _PASSWORD, ["^@@@@@20##", "^@@@@####", "@@@@@@##", "@@@@@##", "@@@@###!", "@@@##@@@", "^^^@@@@^^^", "^" * 16, "@" * 22], 1),
    ("credential", _PASSWORD, _WORDS, 0),
    ("document", _DOCUMENT, ["^##^##^##", "^########", "######", "###^^####", "########^", "^^######", "^^#######"], 1),
    ("document", _DOCUMENT, [*_WORDS, "20##-0#-1#", "1#.0#.20##"], 0),
]
