"""Reference data on names and writing scripts for PII detection and surrogate generation."""

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sarah "
        "Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph "
        "Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan "
        "Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Family name suffixes that indicate gender.
GENDERED_ENDINGS = (
    "dóttir ova ová ska ski son ев ева ин ина ов ова ская ский ας η ης ος ου".split()
)

# Consonants and vowels used to generate surrogates, by script. Scripts without that split use two character sets.
LETTERS_BY_SCRIPT = {
    "Latin": ("bcdfghklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφχ", "αειο"),
    "Armenian": ("բգդզլկմնպսվտր", "աեիո"),
    "Arabic": ("بتجدرزسفكلمن", "اوي"),
    "Hebrew": ("בגדזחלסקרשת", "אהוי"),
    "Devanagari": ("कगचजतदनपबम", "यरलव"),
    "Thai": ("กคงจดตนบปม", "ยรวอ"),
    "Hangul": ("가나다라마바사자하", "민서수영은준지"),
    "Hiragana": ("かきくさしたちなはまら", "あいうえお"),
    "Katakana": ("カキクサシタチナハマラ", "アイウエオ"),
    "Han": ("山川木林水田石竹花金", "中天安平文明春永"),
}
