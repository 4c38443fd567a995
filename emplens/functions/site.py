"""Site layout in one place: URL templates, page selectors and state keys.

The review site's class names look generated and are likely to change, so every
selector and template the jobs use lives here rather than inside the job code.
"""

from __future__ import annotations

DEFAULT_HOST = "https://www.jobreviews.example"

# Section names, in the order the crawl visits them.
PAGED_SECTIONS = ("reviews", "salaries", "interviews")
CRAWL_SECTIONS = ("reviews", "salaries", "interviews", "benefits", "diversity")

# Status codes of the work-status store.
STATUS_PENDING = 0
STATUS_CLAIMED = 1
STATUS_STARTED = 999
STATUS_ABORTED = -1
SECTION_DONE_CODE = {
    "reviews": 1001,
    "salaries": 1002,
    "interviews": 1003,
    "benefits": 1004,
    "diversity": 1005,
}

# Rows per listing page of each paged section, and the crawl's interview page limit.
PAGE_SIZE = {"reviews": 10, "salaries": 20, "interviews": 10}
INTERVIEW_PAGE_LIMIT = 999

# URL templates after the host; {slug}, {code} (with its leading E), {n} and {status}.
URL_TEMPLATES = {
    "directory": "/Reviews/index.htm?overall_rating_low=0&page={n}&filterType=RATING_OVERALL",
    "overview": "/Overview/Working-at-{slug}-EI_I{code}.11,{end}.htm",
    "reviews": "/Reviews/{slug}-Reviews-{code}_P{n}.htm?filter.iso3Language=eng",
    "salaries": "/Salary/{slug}-Salaries-{code}_P{n}.htm",
    "interviews": "/Interview/{slug}-Interview-Questions-{code}_P{n}.htm",
    "benefits": "/Benefits/{slug}-Benefits-{code}.htm",
    "benefits_status": "/Benefits/{slug}-Benefits-{code}.htm?filter.employmentStatus={status}",
    "diversity": "/Culture/{slug}-DEI-{code}.htm",
}

# Regexes that invert the templates on the URL path and query (host ignored).
# Groups: slug, code, page number (paged sections only).
ROUTE_PATTERNS = {
    "reviews": r"^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm(?:[?#].*)?$",
    "salaries": r"^/Salary/([^/?#]+?)-Salaries-(E[0-9]+)_P([0-9]+)\.htm(?:[?#].*)?$",
    "interviews": r"^/Interview/([^/?#]+?)-Interview-Questions-(E[0-9]+)_P([0-9]+)\.htm(?:[?#].*)?$",
    "benefits": r"^/Benefits/([^/?#]+?)-Benefits-(E[0-9]+)\.htm(?:[?#].*)?$",
    "diversity": r"^/Culture/([^/?#]+?)-DEI-(E[0-9]+)\.htm(?:[?#].*)?$",
    "overview": r"^/Overview/Working-at-([^/?#]+?)-EI_I(E[0-9]+)\.[0-9]+,[0-9]+\.htm(?:[?#].*)?$",
}
DIRECTORY_PATTERN = r"^/Reviews/index\.htm\?(?:[^#]*&)?page=([0-9]+)(?:[&#].*)?$"
SCHEME_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"

# Slug and employer code inside a catalog overview URL (first match, shortest slug).
EMPLOYER_KEY_PATTERN = r"Working-at-(.*?)-EI_I(E\d+)"

# Review cards. R is the shared class prefix of every card field.
R = "review-details__review-details-module__"
CARD_CLASS = R + "topReview"
CARD_TEXT_FIELDS = (
    ("rating", R + "overallRating"),
    ("date", R + "reviewDate"),
    ("employee", R + "employee"),
    ("employee_details", R + "employeeDetails"),
    ("location", R + "location"),
)
CARD_TITLE_EXACT = R + "detailsLink " + R + "title"
CARD_ICON_CONTAINER = R + "iconContainer"

# Verdict icons: the two path outlines, the no-opinion bar width and the n/a circle radius.
APPROVE_PATH = "m8.835 17.64-3.959-3.545a1.19 1.19 0 0 1 0-1.735 1.326 1.326 0 0 1 1.816 0l3.058 2.677 7.558-8.678a1.326 1.326 0 0 1 1.816 0 1.19 1.19 0 0 1 0 1.736l-8.474 9.546c-.501.479-1.314.479-1.815 0Z"
DISAPPROVE_PATH = "M18.299 5.327a1.5 1.5 0 0 1 0 2.121l-4.052 4.051 4.052 4.053a1.5 1.5 0 0 1-2.121 2.121l-4.053-4.052-4.051 4.052a1.5 1.5 0 0 1-2.122-2.121l4.052-4.053-4.052-4.051a1.5 1.5 0 1 1 2.122-2.121l4.05 4.051 4.054-4.051a1.5 1.5 0 0 1 2.12 0Z"
NO_OPINION_RECT_WIDTH = "17.461"
NA_CIRCLE_R = "7.5"
VERDICT_COLUMNS = ("recommend", "ceo_approval", "business_outlook")

# Sub-rating keys of each review in the page state, in output column order.
SUBRATING_KEYS = (
    ("ratingWorkLifeBalance", "work_life_balance"),
    ("ratingCultureAndValues", "culture_and_values"),
    ("ratingDiversityAndInclusion", "diversity_and_inclusion"),
    ("ratingSeniorLeadership", "senior_leadership"),
    ("ratingCareerOpportunities", "career_opportunities"),
    ("ratingCompensationAndBenefits", "compensation_and_benefits"),
)

# Company metrics in the page state, in output column order; reviewCount is digits only.
COMPANY_METRIC_KEYS = (
    ("overallRating", "overall_rating"),
    ("reviewCount", "review_count"),
    ("recommendToFriendRating", "recommend_to_friend_rating"),
    ("ceoRating", "ceo_rating"),
    ("businessOutlookRating", "business_outlook_rating"),
    ("cultureAndValuesRating", "culture_and_values_rating"),
    ("diversityAndInclusionRating", "diversity_and_inclusion_rating"),
    ("careerOpportunitiesRating", "career_opportunities_rating"),
    ("workLifeBalanceRating", "work_life_balance_rating"),
    ("seniorManagementRating", "senior_management_rating"),
    ("compensationAndBenefitsRating", "compensation_and_benefits_rating"),
)
APP_STATE_MARKER = "window.appCache"

# Page footers and counters.
FOOTER_CLASS = "paginationFooter"
REVIEW_TOTAL_PATTERN = r"of ([\d,]+) Reviews"
INTERVIEW_TOTAL_PATTERN = r"of ([\d,]+)"
SALARY_TOTAL_PATTERN = r"of (\d+)"
SALARY_TOTAL_PATTERN_COMMAS = r"of ([\d,]+)"

# Salary table.
SALARY_ROW_CLASS = "salarylist_table-row__ThC_D"
SALARY_TITLE_CELL = "jobTitle"
SALARY_PAY_CELL = "totalComp"
SALARY_TOTAL_CLASS = "salarylist_bold__J20df"
SALARY_DETAIL_CLASS = "salarylist_sub-data__MsmA5"

# Interview list.
INTERVIEW_LIST_TEST = "InterviewList"
INTERVIEW_ROW_CLASS = "row"
INTERVIEW_APPLICATION_CLASS = "mt"
INTERVIEW_HEADING = "Interview"
QUESTIONS_HEADING = "Interview Questions"
QUESTIONS_HEADING_CLASS = "d-block mb-xsm"
NOT_PROVIDED = "Not Provided"

# Benefits.
BENEFIT_LOCATION_LABEL = "Location"
BENEFIT_COUNTRY_CLASS = "dropdownOptionLabel"
BENEFIT_STATUS_SELECT_TEST = "employee-status-filter"
BENEFIT_RATING_TEST = "benefit-rating"
BENEFIT_COUNT_CLASS_EXACT = "d-flex justify-content-center mb css-1uyte9r"
EMPLOYMENT_STATUS_PARAM = "filter.employmentStatus="

# Diversity dialog (CSS class sets; every listed class must be present).
DIALOG_CLASS = "modal_content"
DIALOG_TITLE = ("h2", ("mt-0", "mb", "css-93svrw", "el6ke055"))
DIALOG_RATING = ("span", ("my-0", "mr-xsm", "gd-ui-star", "css-1dq5rja", "el6ke054"))
DIALOG_PERCENT = ("tspan", ("emtn-lc7fha",))
DIALOG_BAR = ("div", ("ratingBarFill", "d-flex", "justify-content-end", "align-items-center", "px-xsm"))
DIVERSITY_COLUMNS = (
    "title", "overall_rating", "recommend_to_friend", "approve_of_ceo", "positive_business_outlook",
    "career_opportunities", "compensation_and_benefits", "culture_and_values", "diversity_and_inclusion",
    "senior_management", "work_life_balance",
)

# Directory listing and overview lookups.
DIRECTORY_ANCHOR_TEST = "cell-Reviews-url"
DIRECTORY_REQUIRED_ID = "Explore"
OVERVIEW_DETAILS_CLASS = "employer-overview__employer-overview-module__employerDetails"
