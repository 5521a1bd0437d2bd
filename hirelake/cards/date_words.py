"""Vocabulary that maps relative-date words to language-independent symbols.

s60   time unit, in seconds     v20   number, added to adjacent numbers
n12   time unit, in months      x100  multiplier for the preceding number
d1    offset, in days ago       - +   past or future direction marker
"""

# Regex replacements that normalize multi-word phrases and compounds to vocabulary words.
PHRASE_REPLACEMENTS = {
    r"\b(?:(?:the )?day before yesterday|avant[- ]hier|antes de ayer)\b": "vorgestern",
    r"\baujourd.hui\b|только что|\bi dag\b": "today",
    r"\bi går": "igår",
    r"\bil y a\b": "hace",
    r"\bdentro de\b": "dans",
    # After a unit, 'ago' is English. Elsewhere it is short for August in the Romance languages.
    r"(?<=[a-z]{3}|\d[dh]|\d [dh]) ago\b": " назад",
    r"\bquatre[- ]vingts?\b": "octante",
    r"(?<=ein|zwei|drei|vier|fünf|sechs|sieben|acht|neun|hundert|tausend)und": " ",
    r"hundert|tausend|\bdieci|\bveinti|cient[oa]s\b": " $0 ",
}

_UNITS = {
    "s1": "секунду секунды секунд second seconds sekunde sekunden seconde secondes segundos",
    "s60": "минуту минуты минут мин minute minutes min хвилин minuten minuto minutos minuti minut"
    " minuter dakika",
    "s3600": "час часа часов ч hour hours h годину години годин stunde stunden heure heures hora"
    " horas ora ore uur godzin timmar saat",
    "s86400": "день дня дней дн сутки суток day days d дні днів tag tage tagen jour jours día días"
    " dia dias giorno giorni dni dag dagen dagar gün",
    "s604800": "неделя неделю неделе недели недель нед week weeks тиждень тижні woche wochen"
    " semaine semaines semana semanas settimana settimane weken tydzień vecka veckor hafta",
    "n1": "месяц месяце месяца месяцев мес month months місяць місяці monat monaten mois mes meses"
    " mese mesi maand maanden miesiąc månad månader ay",
    "n12": "год года году лет year years рік jahr jahren ans année año años anno anni jaar år yıl",
}
_RELATIVE_DAYS = {
    "d0": "сегодня сейчас today now сьогодні heute hoy oggi hoje vandaag dzisiaj dnes idag tänään"
    " bugün 今天 今日",
    "d1": "вчера yesterday вчора gestern hier ayer ieri ontem gisteren wczoraj včera igår eilen"
    " tegnap dün 昨天 昨日",
    "d2": "позавчера позавчора vorgestern anteayer antier anteontem eergisteren przedwczoraj"
    " förrgår 前天",
}
_DIRECTION_MARKERS = {
    "-": "назад прошлой прошлом last тому vor hace fa há atrás geleden temu sedan önce",
    "+": "через следующей следующем in next dans sonra",
    "- 0": "этой этом this",
    "s86400 -": "天前 日前",
    "s604800 -": "周前",
    # Stop words that carry no date information.
    "": "опубликовано обновлено на и posted updated and und et y för",
}

# Number words for 0 to 19, tens from 20, and hundreds from 200. '/' separates word variants.
_ONES = (
    "ноль один/одна/одну/одни два/две/двое/пару три/трое четыре пять шесть семь восемь девять"
    " десять одиннадцать двенадцать тринадцать четырнадцать пятнадцать шестнадцать семнадцать"
    " восемнадцать девятнадцать",
    "zero one/a/an two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    " fifteen sixteen seventeen eighteen nineteen",
    "null ein/eins/eine/einem/einen/einer zwei drei vier fünf sechs sieben acht neun zehn elf zwölf"
    " dreizehn vierzehn fünfzehn sechzehn siebzehn achtzehn neunzehn",
    "zéro un/une deux trois quatre cinq six sept huit neuf dix onze douze treize quatorze quinze"
    " seize",
    "cero un/ún/uno/una dos/dós tres/trés cuatro cinco seis/séis siete/sete ocho nueve/nove"
    " diez/dieci once doce trece catorce quince",
)
_TENS = (
    "двадцать тридцать сорок пятьдесят шестьдесят семьдесят восемьдесят девяносто",
    "twenty thirty forty fifty sixty seventy eighty ninety",
    "zwanzig dreißig/dreissig vierzig fünfzig sechzig siebzig achtzig neunzig",
    "vingt trente quarante cinquante soixante septante octante/huitante nonante",
    "veinte/veinti treinta cuarenta cincuenta sesenta setenta ochenta noventa",
)
_HUNDREDS = (
    "двести триста четыреста пятьсот/quinientos/quinientas шестьсот семьсот восемьсот девятьсот",
)
_MULTIPLIERS = {
    "x100": "сто hundred hundert cent cents cien ciento cientos cientas",
    "x1000": "тысяча тысячу тысячи тысяч thousand tausend mille mil",
    "x1000000": "миллион миллиона миллионов million millions millionen millón millones",
}


def build_relative_word_symbols() -> dict[str, str]:
    """Return a mapping from each relative-date word to its symbols."""
    words_by_symbol = _UNITS | _RELATIVE_DAYS | _DIRECTION_MARKERS | _MULTIPLIERS
    symbols = {
        word: symbol
        for symbol, words in words_by_symbol.items()
        for word in words.split()
    }
    for word_lists, start, step in (
        (_ONES, 0, 1),
        (_TENS, 20, 10),
        (_HUNDREDS, 200, 100),
    ):
        for number_words in word_lists:
            for index, variants in enumerate(number_words.split()):
                symbols |= dict.fromkeys(
                    variants.split("/"), f"v{start + index * step}"
                )
    return symbols
