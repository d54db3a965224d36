"""Message templates of the audited application.

A template is the unrendered message text of a log record; it names the event type and
fixes the shape of the record's payload.  The values must match the application's logs
character for character.
"""

# Cohort count request: start, compile, completion, failure.
COUNT_START = "FullCount starting. DTO:{@DTO}"
COUNT_COMPILE = "CTE SqlStatement:{Sql}"
COUNT_DONE = "FullCount cohort retrieved. Cohort:{@Cohort}"
COUNT_FAILED = "Failed to execute query. Error:{Error}"

# Dataset fetch: start, compile, completion; failures share FETCH_FAILED.
DATASET_START = "Dataset starting. QueryRef:{QueryRef} DatasetRef:{DatasetRef}"
DATASET_COMPILE = "Compiled dataset execution context. Context:{@Context}"
DATASET_DONE = "Dataset complete. Patients:{Patients} Records:{Records}"
FETCH_FAILED = "Failed to fetch dataset. QueryID:{QueryID} DatasetID:{DatasetID} Error:{Error}"

# Demographics fetch: start, compile, completion; failures share FETCH_FAILED.
DEMOGRAPHICS_START = "Demographics starting. QueryRef:{QueryRef}"
DEMOGRAPHICS_COMPILE = "Compiled demographic execution context. Context:{@Context}"
DEMOGRAPHICS_DONE = "Demographics complete. Exported:{Exported} Total:{Total}"

# Concept tree browsing and search.
CONCEPT_CHILDREN = "Getting child concepts. Parent:{Parent}"
SEARCH = "Searching hints by terms. Terms:{Terms}"
HINTS_FOUND = "Found hints. Hints:{Hints}"

# Sign-in.
TOKEN_ISSUED = "Created Access Token. Attestation:{@Attestation} Token:{Token}"
NOT_AUTHORIZED = "User is not authorized to use Birch. Error:{Error}"
NOT_A_USER_MARKER = "is not a Birch user"

# Saved queries: start, save, failure; deletion.
SAVE_START = "Saving query. Id:{Id} Ast:{Ast}"
SAVE = "Saving query. Query:{Query} Payload:{@Payload}"
SAVE_FAILED = "Failed to save query. Query:{@Query} Code:{Code} Error:{Error}"
DELETE = "Deleting query. Query:{Query} Force:{Force}"
QUERY_URN_PREFIX = "urn:birch:query:"

# Export of a cohort to the external research-data system.
EXPORT_REDCAP = "Creating REDCap Project. Project:{Project}"

# The three request families that run a query, as (start, compile, completion, failure).
FAMILIES = {
    "count": (COUNT_START, COUNT_COMPILE, COUNT_DONE, COUNT_FAILED),
    "dataset": (DATASET_START, DATASET_COMPILE, DATASET_DONE, FETCH_FAILED),
    "demographics": (DEMOGRAPHICS_START, DEMOGRAPHICS_COMPILE, DEMOGRAPHICS_DONE, FETCH_FAILED),
}
