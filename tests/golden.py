"""A hand-written application log covering every event type the audit views read.

All names, ids and values are made up for the tests.
"""

GOLDEN_LOG = r"""
{"Timestamp":"2019-07-22T15:10:10.0000000-07:00","Level":"Information","MessageTemplate":"FullCount starting. DTO:{@DTO}","Properties":{"RequestId":"r1","User":"ann@example.org","SessionId":"s1","ActionId":"a1","ActionName":"Count","ConnectionId":"c1","RequestPath":"/count","SourceContext":"Cohort","QueryId":"","DTO":{"Panels":[{"Index":0,"IncludePanel":true,"DateFilter":{"Start":{"Date":"0001-01-01T00:00:00","Increment":-6,"DateIncrementType":"Month"},"End":{"Date":"2019-07-01T00:00:00","Increment":0,"DateIncrementType":"Specific"}},"SubPanels":[{"Index":0,"IncludeSubPanel":true,"MinimumCount":2,"JoinSequence":{"SequenceType":"Encounter","DateIncrementType":"Day","Increment":3},"PanelItems":[{"Index":0,"Resource":{"Id":"00000000-0000-0000-0000-00000000000A","UniversalId":"urn:birch:concept:age"},"NumericFilter":{"FilterType":"Between","Filter":[18,65]}},{"Index":5,"Resource":{"Id":"00000000-0000-0000-0000-00000000000b"}}]}]},{"Index":1,"IncludePanel":false,"SubPanels":[]}]}}}
{"Timestamp":"2019-07-22T15:10:10.1000000-07:00","MessageTemplate":"CTE SqlStatement:{Sql}","Properties":{"RequestId":"r1","Sql":"SELECT 1"}}
{"Timestamp":"2019-07-22T15:10:10.3600000-07:00","MessageTemplate":"FullCount cohort retrieved. Cohort:{@Cohort}","Properties":{"RequestId":"r1","Cohort":{"Count":46}}}
{"Timestamp":"2019-07-22T15:10:10.6000000-07:00","MessageTemplate":"Failed to execute query. Error:{Error}","Properties":{"RequestId":"r1","Error":"timeout"}}
{"Timestamp":"2019-07-22T15:11:00.0000000-07:00","MessageTemplate":"Dataset starting. QueryRef:{QueryRef} DatasetRef:{DatasetRef}","Properties":{"RequestId":"r2"}}
{"Timestamp":"2019-07-22T15:11:00.1000000-07:00","MessageTemplate":"Compiled dataset execution context. Context:{@Context}","Properties":{"RequestId":"r2","Context":{"DatasetId":"{00000000-0000-0000-0000-00000000000C}","Shape":"Observation","CompiledQuery":"SELECT 2","DatasetQuery":{"UniversalId":"urn:birch:dataset:labs","Name":"Labs","Category":"Clinical"},"Parameters":[{"Value":"q"},{"Value":"2019-01-01T00:00:00-08:00"},{"Value":"2019-06-30T00:00:00-07:00"}]}}}
{"Timestamp":"2019-07-22T15:11:01.1000000-07:00","MessageTemplate":"Dataset complete. Patients:{Patients} Records:{Records}","Properties":{"RequestId":"r2","Patients":46,"Records":"900"}}
{"Timestamp":"2019-07-22T15:12:00.0000000-07:00","MessageTemplate":"Demographics starting. QueryRef:{QueryRef}","Properties":{"RequestId":"r3"}}
{"Timestamp":"2019-07-22T15:12:00.1000000-07:00","MessageTemplate":"Compiled demographic execution context. Context:{@Context}","Properties":{"RequestId":"r3","Context":{"Shape":"Demographics","CompiledQuery":"SELECT 3"}}}
{"Timestamp":"2019-07-22T15:12:00.3600000-07:00","MessageTemplate":"Demographics complete. Exported:{Exported} Total:{Total}","Properties":{"RequestId":"r3","Exported":40,"Total":46}}
{"Timestamp":"2019-07-22T15:12:30.0000000-07:00","MessageTemplate":"Failed to fetch dataset. QueryID:{QueryID} DatasetID:{DatasetID} Error:{Error}","Properties":{"RequestId":"orphan","Error":"denied"}}
{"Timestamp":"2019-07-22T15:13:00.0000000-07:00","MessageTemplate":"Getting child concepts. Parent:{Parent}","Properties":{"RequestId":"r4","User":" ","Parent":"00000000-0000-0000-0000-00000000000d"}}
{"Timestamp":"2019-07-22T15:14:00.0000000-07:00","MessageTemplate":"Searching hints by terms. Terms:{Terms}","Properties":{"RequestId":"r5","Terms":"asthma"}}
{"Timestamp":"2019-07-22T15:14:00.1000000-07:00","MessageTemplate":"Found hints. Hints:{Hints}","Properties":{"RequestId":"r5","Hints":[{"Text":"a"},{"Text":"b"},null]}}
{"Timestamp":"2019-07-22T15:15:00.0000000-07:00","MessageTemplate":"Created Access Token. Attestation:{@Attestation} Token:{Token}","Properties":{"RequestId":"r6","Token":"dummy","Attestation":{"SessionType":"Research","IsIdentified":false,"Documentation":{"ExpirationDate":"0001-01-01T00:00:00","Institution":"Example","Title":"Study"}}}}
{"Timestamp":"2019-07-22T15:16:00.0000000-07:00","MessageTemplate":"User is not authorized to use Birch. Error:{Error}","Properties":{"RequestId":"r7","User":"other","Error":"DOM\\bo is not a Birch user."}}
{"Timestamp":"2019-07-22T15:17:00.0000000-07:00","MessageTemplate":"Saving query. Id:{Id} Ast:{Ast}","Properties":{"RequestId":"r8"}}
{"Timestamp":"2019-07-22T15:17:00.1000000-07:00","MessageTemplate":"Saving query. Query:{Query} Payload:{@Payload}","Properties":{"RequestId":"r8","Query":"00000000-0000-0000-0000-00000000000e","Payload":{"UniversalId":{"Value":"urn:birch:query:abc:12"},"Ver":2,"Name":"Mine","Category":""}}}
{"Timestamp":"2019-07-22T15:17:00.2000000-07:00","MessageTemplate":"Failed to save query. Query:{@Query} Code:{Code} Error:{Error}","Properties":{"RequestId":"r8","Code":409,"Error":"conflict"}}
{"Timestamp":"2019-07-22T15:18:00.0000000-07:00","MessageTemplate":"Deleting query. Query:{Query} Force:{Force}","Properties":{"RequestId":"r9","Query":"URN:BIRCH:QUERY:abc:12","Force":true}}
{"Timestamp":"2019-07-22T15:19:00.0000000-07:00","MessageTemplate":"Creating REDCap Project. Project:{Project}","Properties":{"RequestId":"r10","Project":"p"},"Renderings":{"Project":[{"Format":"l","Rendering":"p"}]}}
{"Timestamp":"2019-07-22T15:20:00.0000000-07:00","MessageTemplate":"Refreshed ServerState","Properties":{}}
""".strip()


def golden_records(spark, text: str = GOLDEN_LOG):
    """The golden log as (file_name, record) rows, one record per line."""
    rows = [("api-20190722.log", line) for line in text.splitlines() if line.strip()]
    return spark.createDataFrame(rows, "file_name string, record string")
