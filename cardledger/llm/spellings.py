"""Labelled examples of how ordinary and random strings are spelled.

The ordinary ones are words and parts of names, joined as in running text, program
code, addresses and dates.  The random ones are drawn evenly from the alphabets in
which keys are written.  None comes from the texts to be searched, so a key in them
can't pass for ordinary by being there.
"""

from __future__ import annotations

import random
import string

#: Words of languages in Latin letters and parts of program names, as far as they are written in ASCII.
WORDS = """
the and that with from this have which their would there about when were your will more time people into some could them other than then
first after water because through between government development international information understanding responsibility relationship
environment organization university experience knowledge important different available community management technology performance
administration communication representative characteristics straightforward acknowledgement counterproductive interdisciplinary
nevertheless notwithstanding throughout everything something yesterday tomorrow beautiful weather kitchen window bridge church
night light thought daughter brought school friend world young every where should while great house small large place again
still never under last long little own old year day way man woman child work life hand part eye week case point company number
group problem fact question answer morning evening music picture family money story month right study book word business issue side
kind head service power hour game line member law car city name president team minute idea body back parent face others level
office door health person art history party result change reason research girl guy moment air teacher force education
get set put add remove update delete create read write open close start stop run test check find search list item items key value
index count size length max min sum total user account password login session cookie request response client server host port path
file folder directory config settings options default version build release debug error warning message handler listener event
callback function class method object array string integer boolean double float buffer stream reader writer parser format encode
decode convert transform filter map reduce join split sort merge group order query table column row schema database connection
transaction commit rollback timeout retry thread process queue task job worker executor scheduler manager factory builder provider
service controller repository adapter wrapper context application component module package import export public private static
final abstract interface implementation exception argument parameter attribute property field variable constant expression
statement operator iterator generator collection container element node tree graph edge matrix vector model train predict
layer weight batch image width height color font style button label text input output view page header footer menu icon
http https www com org net html php index xml json css img src href utm source articles blog news category tag product
products shop cart checkout search archive downloads upload uploads content media static assets images video watch wiki
und der die das nicht eine einen werden haben sich auch nach oder wenn kann durch gegen zwischen wieder schon immer
gesellschaft geschwindigkeit wissenschaft wirtschaft verantwortung entwicklung bundesregierung krankenversicherung
rechtsschutzversicherung freundschaft arbeitsunfaehigkeit verkehrspolizei ausbildung unabhaengigkeit moeglichkeit
zusammenarbeit lebensmittelgeschaeft donaudampfschifffahrt sehenswuerdigkeit grundstuecksverkehr aufmerksamkeit
kindergarten schreibtisch schmetterling herbst strasse haeuser einheit freiheit fluss zeitung beispiel wichtig
erlich lich keit heit ung chen schlecht entsprechend verpflichtung berechtigung einschliesslich verschiedene
les des une dans pour que qui sur avec pas est sont nous vous leur mais comme tout plus fait etre cette aussi
aujourdhui quelque toujours maintenant beaucoup gouvernement developpement anticonstitutionnellement connaissance
heureusement bibliotheque appartement bouteille feuille oiseaux chateaux nouvelle travailler questionnaire
necessairement environnement etablissement quatre fromage jour eau beau lequel auxquelles vieux mieux ailleurs
los las una para con por como pero sus este esta entre cuando muy sin sobre tambien hasta hay donde quien desde todo
nosotros durante siempre gobierno desarrollo universidad conocimiento responsabilidad trabajadores ayuntamiento
desafortunadamente electrodomesticos guerra izquierda pueblo ciudad mujer hijo noche leche llamar mayor ejercicio
che non per del della sono anche come questo quella perche molto stato essere gli nel alla tutti citta precipitevolissimevolmente
conoscenza ragazzo famiglia bicchiere giorno chiesa acqua grazie sviluppo amministrazione figlio soggiorno zucchero
nao uma mais mas foi pelo pela seus quando muito tambem ja eu desenvolvimento conhecimento informacao trabalho
inconstitucionalissimamente coracao filho mulher obrigado cidade janeiro queijo
het een van dat niet zijn voor met aan ook maar hij wordt naar verantwoordelijkheid ontwikkeling maatschappij
arbeidsongeschiktheidsverzekering gezelligheid vrijheid schrijven geschiedenis uitzendbureau goed huis dijk tijd
och att det som inte ett han hon jag har till utveckling samhalle sjukskrivning arbetsmarknad kunskap fjorton
ikke jeg deg oppmerksomhet udvikling selvfolgelig hvordan kjaerlighet samfund
ja ei se oli hanen mutta kuin niin epajarjestelmallisyys yhteiskunta kehitys tietokone lentokone kiitos paiva
nie jest sie na do tak jak ale czy przez przedsiebiorstwo konstytucja odpowiedzialnosc wszystko szczescie rzeczywistosc
ktory dziekuje wykorzystywanie grzyb czlowiek neni jsem ktery protoze nejneobhospodarovavatelnejsi spolecnost vzdelavani
hogy nem egy van meg csak megszentsegtelenithetetlensegeskedeseitekert egeszseg szerencse gyermek kozott magyarorszag
bir bu ve icin degil olarak muvaffakiyetsizlestiricilestiriveremeyebileceklerimizden gelistirme universite ogretmen
yang dan tidak dengan untuk dari ini itu akan pada mempertanggungjawabkan pembangunan pemerintah masyarakat
si nu este pentru care din sunt mai dezvoltare invatamant cunostinte hindi ang mga ng pinakamakapangyarihan
khong nguoi viet nghia truong duong shinbun arigatou gozaimasu tokyo watashi kudasai zhongguo xuexi pengyou shanghai
""".split()

#: Characters in an order that people type or list them in.
ROWS = (string.ascii_lowercase, string.digits, "qwertyuiop" "asdfghjkl" "zxcvbnm", "qwertzuiop" "asdfghjkl" "yxcvbnm", "azertyuiop" "qsdfghjklm" "wxcvbn")

#: Alphabets in which keys are written.
_LETTERS, _DIGITS = string.ascii_letters, string.digits
KEY_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    _LETTERS,
    string.ascii_lowercase + _DIGITS,
    string.ascii_uppercase + _DIGITS,
    _LETTERS + _DIGITS,
    _LETTERS + _DIGITS + "+/",
    _LETTERS + _DIGITS + "_-",
)


def random_strings(count: int = 400, length: int = 32, seed: int = 1) -> list[str]:
    """``count`` strings from each of ``KEY_ALPHABETS``."""
    draw = random.Random(seed)
    return ["".join(draw.choices(alphabet, k=length)) for alphabet in KEY_ALPHABETS for _ in range(count)]


def ordinary_strings(count: int = 300, seed: int = 1) -> list[str]:
    """Every word as it is, and ``count`` strings of each way to join words, numbers or repeated marks, of rows of keys and of DNA."""
    draw = random.Random(seed)

    def words() -> list[str]:
        return draw.choices(WORDS, k=draw.randint(2, 5))

    def number() -> str:
        return str(draw.randrange(10 ** draw.randint(1, 9)))

    joined = (
        lambda: "".join(words()),
        lambda: "_".join(words()),
        lambda: "-".join(words()),
        lambda: "/" + "/".join(words()),
        lambda: "_".join(words()).upper(),
        lambda: "".join(w.capitalize() for w in words()),
        lambda: draw.choice(WORDS) + "".join(w.capitalize() for w in words()),
        lambda: "-".join(w.capitalize() for w in words()),
        lambda: "".join(words()).upper(),
        lambda: draw.choice(WORDS) + draw.choice(["", "_", "-", "/", "="]) + number() + draw.choice(["", "_", "-", "/"]) + draw.choice(WORDS),
        lambda: f"{draw.randint(1900, 2099)}-{draw.randint(1, 12):02}-{draw.randint(1, 31):02}/{number()}-{number()}",
        lambda: (draw.choice(ROWS) * 3)[draw.randrange(20) :][: draw.randint(10, 40)],
        lambda: "".join(draw.choices("ACGT", k=40)),
    )
    lines = [mark * 120 for mark in "-_=+/" + _LETTERS + _DIGITS]
    return WORDS + lines + [join() for join in joined for _ in range(count)]
