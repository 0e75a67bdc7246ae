"""Values stored in the tables and exchanged with other systems. They must remain in Portuguese."""

# The event type that clinics can query.
VIOLENCE = "violencia"

# Event detection methods. METHODS defines their order in reports.
NO_METHOD = "n_a"
SEMANTIC_METHOD = "modelo_semantica_explicita"
CLASSIFIER_METHOD = "modelo_classificacao_provavel"
NOTIFICATION_METHOD = "notificacao_sinan"
METHODS = (NO_METHOD, SEMANTIC_METHOD, CLASSIFIER_METHOD, NOTIFICATION_METHOD)

# Source systems allowed in an event's provenance.
PRIMARY_CARE_SOURCE = "e-SUS APS"
NOTIFICATION_SOURCE = "Sinan - Violências"
PROVENANCE_SOURCES = (PRIMARY_CARE_SOURCE, NOTIFICATION_SOURCE)

# Numeric identifier types and their lengths: taxpayer number (CPF) and health card number (CNS).
CPF = "cpf"
CNS = "cns"
NUMERIC_IDENTIFIERS = (CPF, CNS)
CPF_LENGTH = 11
CNS_LENGTH = 15

# Source systems for record linkage, ordered by health card number reliability, highest first.
PRIMARY_CARE_SYSTEM = "esus_aps"
NOTIFICATION_SYSTEM = "sinan_viol"
LINKED_SYSTEMS = (PRIMARY_CARE_SYSTEM, NOTIFICATION_SYSTEM, "sinan_iexo", "sim", "sih")

# Label types that the two models assign to a linked record.
SEMANTIC_LABEL = "Padrão semântico"
CLASSIFIER_LABEL = "Classificação"
