"""Lookup tables of names, titles and letters for detecting and pseudonymizing person names."""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Aisha Alice Amanda Angela Anna Barbara Brigitte Carmen Caroline "
    "Catherine Chiara Christine Claire Claudia Deborah Dorothy Elizabeth Emily Emma Fatima "
    "Francesca Françoise Giulia Hannah Helen Helga Ingrid Isabel Isabelle Jane Jennifer Jessica "
    "Julia Karen Katarzyna Katharina Kimberly Laura Linda Lisa Lucía Margaret Maria Marie Mary "
    "María Melissa Michelle Monika Nancy Nathalie Nicole Olivia Patricia Priya Rachel Rebecca "
    "Sabine Sandra Sarah Sofia Sophie Stephanie Susan Sylvie Ursula",
    (
        "Latin",
        "male",
    ): "Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian "
    "Carlos Charles Christopher Daniel David Edward Fernando François George Giovanni Giuseppe "
    "Hans Henry Hiroshi Jacques James Jason Javier John Joseph Joshua José Juan Jürgen Kenneth "
    "Kevin Klaus Luis Manuel Matthew Michael Michel Miguel Mohammed Nicolas Pablo Patrick Paul "
    "Peter Philippe Pierre Piotr Rahul Richard Robert Stefan Stephen Steven Thomas William "
    "Wolfgang",
    ("Cyrillic", "female"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    ("Cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
}

# Common family names by script, and by gender where their form depends on it.
FAMILY_NAMES = {
    (
        "Latin",
        "any",
    ): "Baker Bernard Carter Dubois Fischer García Hughes López Miller Moreau "
    "Novak Rossi Schmidt Silva Turner Weber",
    (
        "Cyrillic",
        "female",
    ): "Волкова Козлова Лебедева Морозова Новикова Попова Смирнова Соколова",
    ("Cyrillic", "male"): "Волков Козлов Лебедев Морозов Новиков Попов Смирнов Соколов",
    ("Greek", "female"): "Βλάχου Καραγιάννη Μακρή Νικολαΐδου Παπαδάκη Παππά",
    ("Greek", "male"): "Βλάχος Καραγιάννης Μακρής Νικολαΐδης Παπαδάκης Παππάς",
}

# Regex matching feminine family name endings in Cyrillic and Greek.
FEMALE_FAMILY_ENDING = "[аяαάηήυύ]$"

# Titles that precede a name, by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra госпожа κυρία",
    "male": "Herr Monsieur Mr Señor Sir Sr господин κύριος",
    "any": "Dr Prof",
}

# Consonants and vowels for generating synthetic names.
SYLLABLE_LETTERS = {
    "Latin": ("bdfgklmnprstv", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρστφ", "αεηιο"),
}
