"""Column names shared by the jobs.

Vendor spellings are kept exactly as the vendor's sheets have them
(``Voulnteer``, ``Datesigneddd``), because the exports must line up with the
sheets the vendor sends back.
"""

# The 44 text columns of a returned sheet, in sheet order.
SHEET_COLUMNS = [
    "Batch_ID", "Citizenship", "AGE", "DOBmm", "DOBdd", "DOByy", "FirstName", "MiddleName",
    "LastName", "Suffix", "HomeAreaCode", "HomePhone", "CurrentStreetAddress1",
    "CurrentStreetAddress2", "CurrentCity", "CurrentState", "CurrentZip", "MailingAddress1",
    "MailingAddress2", "MailingCity", "MailingState", "MailingZip", "Race", "Party", "Gender",
    "DateSignedmm", "Datesigneddd", "Datesignedyy", "MobilePhoneAreaCode", "MobilePhone",
    "EmailAddress", "County", "PreviousCounty", "Voulnteer", "License", "PreviousName",
    "PreviousStreetAddress1", "PreviousStreetAddress2", "PreviousCity", "PreviousState",
    "PreviousZip", "BadImage", "Date", "QC_I",
]

# The fifteen QC flags, in the order the QC export writes them.
QC_FLAGS = [
    "IC", "ICS", "ICZ", "IMS", "IMZ", "IPS", "IPZ", "ECS", "EMS", "EPS", "CIS", "CZIS",
    "MZIS", "PZIS", "CZIC",
]

# The seven combined fields QC adds.
COMBINED_FIELDS = [
    "FullCurrentStreetAddress", "FullMailingStreetAddress", "FullPreviousStreetAddress",
    "FullHomePhone", "FullMobilePhone", "FullDOB", "FullDateSigned",
]

# The seven QC summary checks: check name, "included" flag, "valid" flag.
QC_CHECKS = [
    ("current_state", "ICS", "ECS"),
    ("current_zip", "ICZ", "CZIS"),
    ("mailing_state", "IMS", "EMS"),
    ("mailing_zip", "IMZ", "MZIS"),
    ("previous_state", "IPS", "EPS"),
    ("previous_zip", "IPZ", "PZIS"),
    ("county", "IC", "CZIC"),
]

# Header of the QC export: 67 columns, in this order.
QC_EXPORT_COLUMNS = [
    "Batch_Name", "Citizenship", "AGE", "FullDOB", "DOBmm", "DOBdd", "DOByy", "FirstName",
    "MiddleName", "LastName", "Suffix", "FullHomePhone", "HomeAreaCode", "HomePhone",
    "FullCurrentStreetAddress", "CurrentStreetAddress1", "CurrentStreetAddress2", "CurrentCity",
    "CurrentState", "CurrentZip", "FullMailingStreetAddress", "MailingAddress1", "MailingAddress2",
    "MailingCity", "MailingState", "MailingZip", "Race", "Party", "Gender", "FullDateSigned",
    "DateSignedmm", "Datesigneddd", "Datesignedyy", "FullMobilePhone", "MobilePhoneAreaCode",
    "MobilePhone", "EmailAddress", "Batch_ID", "County", "PreviousCounty", "Voulnteer", "License",
    "PreviousName", "FullPreviousStreetAddress", "PreviousStreetAddress1", "PreviousStreetAddress2",
    "PreviousCity", "PreviousState", "PreviousZip", "BadImage", "Date", "QC_I", "IC", "ICS", "ICZ",
    "IMS", "IMZ", "IPS", "IPZ", "ECS", "EMS", "EPS", "CIS", "CZIS", "MZIS", "PZIS", "CZIC",
]

# Header of the returns export after QC: 69 columns, in this order.
RETURNS_QC_EXPORT_COLUMNS = [
    "Batch_Name", "Citizenship", "AGE", "FullDOB", "DOBmm", "DOBdd", "DOByy", "FirstName",
    "MiddleName", "LastName", "Suffix", "FullHomePhone", "HomeAreaCode", "HomePhone",
    "FullCurrentStreetAddress", "CurrentStreetAddress1", "CurrentStreetAddress2", "CurrentCity",
    "CurrentState", "CurrentZip", "FullMailingStreetAddress", "MailingAddress1", "MailingAddress2",
    "MailingCity", "MailingState", "MailingZip", "Race", "Party", "Gender", "FullDateSigned",
    "DateSignedmm", "Datesigneddd", "Datesignedyy", "FullMobilePhone", "MobilePhoneAreaCode",
    "MobilePhone", "EmailAddress", "Batch_ID", "County", "PreviousCounty", "Vote Mail", "Voulnteer",
    "License", "PreviousName", "FullPreviousStreetAddress", "PreviousStreetAddress1",
    "PreviousStreetAddress2", "PreviousCity", "PreviousState", "PreviousZip", "Former County",
    "BadImage", "Date", "QC_I", "IC", "ICS", "ICZ", "IMS", "IMZ", "IPS", "IPZ", "ECS", "EMS", "EPS",
    "CIS", "CZIS", "MZIS", "PZIS", "CZIC",
]

# Batch ids of a client start at client id times this base, plus one.
BATCH_ID_BASE = 10_000_000
