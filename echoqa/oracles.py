"""DuckDB SQL that states what queries return, keyed by query name.

Each statement is one SELECT over views named after the tables
(``questions``, ``answer_history``, ``doc_pages``, ...). The tests run the
Spark job and the statement over the same files and compare the rows.
"""

from echoqa.functions.hashing_sql import EMBED_TEXT_HASHED_SQL
from echoqa.functions.text_sql import CHUNK_DOCUMENTS_SQL, HTML_TO_TEXT_SQL
from echoqa.operators.retrieval_sql import (ANSWER_QUESTIONS_SQL, BENCHMARK_RETRIEVAL_SQL,
                                            CONTEXT_ASSEMBLE_SQL, PROMPT_RENDER_SQL,
                                            RETRIEVE_TOPK_SQL)
from echoqa.operators.reuse_sql import (ANSWER_LOOKUP_SQL, CACHE_ROUTE_SQL, COLLECT_MATCHES_SQL,
                                        HISTORY_LATEST_SQL, REQUEST_FLAGS_SQL, REUSE_LOOKUP_SQL,
                                        SIMILARITY_JOIN_SQL, THRESHOLD_SWEEP_SQL,
                                        TOPK_SIMILAR_HISTORY_SQL, USER_REUSE_SUMMARY_SQL)
from echoqa.operators.saved_reuse_sql import EMBEDDER_SWITCH_SQL
from echoqa.operators.vectors_sql import EMBEDDINGS_RANGE_JOIN_SQL, VECTOR_DISTANCE_SQL
from echoqa.plans.answer_checks_sql import (ANSWER_RELEVANCE_SQL, CALLED_FUNCTIONS_SQL,
                                            CHUNK_SIZE_SWEEP_SQL, REFRESH_STALE_ANSWERS_SQL)
from echoqa.plans.index_sql import (CHANGED_PAGES_SQL, CHUNK_INDEX_STATS_SQL, INDEX_BUILD_SQL,
                                    MANIFEST_COVERAGE_SQL, PAGE_SCAN_SQL)
from echoqa.plans.reports_sql import POPULAR_QUESTIONS_TOPK_SQL, QUESTION_VOLUME_DAILY_SQL
from echoqa.sources.ingest_sql import (INGEST_PAGES_SQL, INGEST_QUESTION_VECTORS_SQL,
                                       INGEST_QUESTIONS_SQL, INGEST_REPLIES_SQL,
                                       VECTOR_VALIDATE_SQL)

ORACLES: dict[str, str] = {
}
