"""Key columns that identify vacancies, and ordering columns that determine the latest record."""

VACANCY_KEY = ["source", "link"]
VERSION_KEY = [*VACANCY_KEY, "version"]

SEEN_ORDER = ["seen_at", "card_id"]
ARRIVAL_ORDER = ["received_at", "card_id"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
PAGE_ORDER = ["captured_at", "page_id"]
PAGE_CARD_ORDER = [*PAGE_ORDER, "position"]
